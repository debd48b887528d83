"""Synthetic text and edge-case DataFrames for testing the corpus operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "one",
    "One two",
    "12 + 34 = 46 !!",
    "nul\x00byte and no\xa0break,   \x1f \x85 line\r\nends\r\nends\r\n",
    "Ünïcödé İSTANBUL é ́ 日本語のテキスト 😀😀 ~ ~~ <|endoftext|> <|ENDOFTEXT|>",
]

# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "own row page line lines key size slot fold features found leaks score kept _working_0 a.b".split()


class TextGenerator:
    """Generates random words from the given syllables, with a long-tailed frequency distribution."""

    def __init__(
        self, seed: int = 0, syllables: str = "ba de ki lo mu na pe ri so tu va wi"
    ):
        self.random = random.Random(seed)
        candidates = (
            "".join(self.random.choices(syllables.split(), k=self.random.randint(2, 4)))
            for _ in range(6000)
        )
        self.vocabulary = list(dict.fromkeys(candidates))

    def words(self, num_words: int) -> list[str]:
        return [
            self.vocabulary[int(len(self.vocabulary) ** self.random.random()) - 1]
            for _ in range(num_words)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with `num_edits` words replaced at random."""
        words = text.split()
        for position in self.random.sample(range(len(words)), num_edits):
            words[position] = self.random.choice(self.vocabulary)
        return " ".join(words)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential `doc_id` values starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, using its name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that each conflicting column appears once and is unchanged unless listed in `overwritten_columns`."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    first_row = result_df.first()
    assert [name for name in CONFLICTING_COLUMNS if first_row[name] != name] == list(
        overwritten_columns
    )


def collect_sorted(df: DataFrame) -> list:
    """Collect rows sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])
