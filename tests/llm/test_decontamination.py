"""Tests for benchmark decontamination, using injected leaks and exact reference implementations of the search steps."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.decontamination import (
    LeakThresholds,
    lcs_lengths,
    drop_contaminated,
    find_leaks,
)
from starmill.llm.latent import Passages, TfIdf, compute_idf, fit_latent_basis
from tests.comparison import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_conflicting_columns_preserved,
    collect_sorted,
    make_documents,
    with_conflicting_columns,
)


def make_benchmark(spark, texts: list[str | None]):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def get_leaked_item_ids(result_df) -> list[list[int]]:
    return [
        [leak.item_id for leak in row.leaks]
        for row in collect_sorted(result_df.select("doc_id", "leaks"))
    ]


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=32), st.text("abcd", max_size=60))
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    dp = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        dp[i + 1, j + 1] = max(
            dp[i, j] + (left[i] == right[j]), dp[i, j + 1], dp[i + 1, j]
        )
    match_masks = [
        sum(1 << i for i, left_char in enumerate(left) if left_char == right_char)
        for right_char in right
    ]
    assert lcs_lengths(np.array([match_masks], np.uint32))[0] == dp[-1, -1]


def test_randomized_svd_matches_top_components_of_exact_svd(spark):
    generator = TextGenerator()
    topics = [generator.random.sample(generator.vocabulary, 12) for _ in range(5)]
    texts = [
        " ".join(generator.random.choices(topic, k=96))
        for n, topic in enumerate(topics, 1)
        for _ in range(20 * n)
    ]
    docs_df = make_documents(spark, texts[1:]).select("text")
    passages = Passages(pa.array(texts))
    tf_idf = TfIdf.over_terms_of(passages, compute_idf(docs_df)[0])
    vectors, values = fit_latent_basis(
        docs_df, tf_idf, tf_idf.matrix(Passages(pa.array(texts[:1]))), rank=5
    )
    _, exact_values, exact_vectors = np.linalg.svd(
        tf_idf.matrix(passages).times(np.eye(tf_idf.width))
    )
    np.testing.assert_allclose(values, exact_values[:5], rtol=0.06)
    assert np.abs(np.diag(exact_vectors[:5] @ vectors)).min() > 0.95


def test_detects_verbatim_and_paraphrased_items_without_false_positives(spark):
    generator = TextGenerator(2)
    items = [generator.text(generator.random.randrange(14, 70)) for _ in range(300)]
    texts = []
    for item_id, item in enumerate(items):
        words = generator.edited(item, len(item.split()) // 6).split()
        for _ in range(len(words) // 8):
            words.insert(generator.random.randrange(len(words)), generator.text(1))
        leaked_text = (
            " ".join(words) if item_id % 2 else item.upper().replace(" ", ",\n", 5)
        )
        texts.append(
            f"{generator.text(item_id)} {leaked_text} {generator.text(item_id % 50)}"
        )
    texts += [generator.text(300) for _ in range(300)]
    # Reversed items are close to the originals in latent space, but share no long common subsequence with them.
    texts += [" ".join(reversed(item.split())) for item in items[:50]]

    leaked_ids = get_leaked_item_ids(
        find_leaks(make_documents(spark, texts), make_benchmark(spark, items))
    )
    assert leaked_ids[:300:2] == [[item_id] for item_id in range(0, 300, 2)]
    assert (
        sum(leaked_ids[item_id] == [item_id] for item_id in range(1, 300, 2))
        >= 0.98 * 150
    )
    assert not any(leaked_ids[300:])


def test_cosine_search_matches_exhaustive_search(spark):
    generator = TextGenerator(4)
    items = [generator.text(generator.random.randrange(10, 50)) for _ in range(40)]
    # Replacing every fourth word puts each passage right at the match threshold.
    paraphrases = (
        " ".join(
            generator.text(1) if n % 4 == 3 else w for n, w in enumerate(item.split())
        )
        for item in items
    )
    texts = [
        f"{generator.text(70)} {item} {generator.text(30)}" for item in paraphrases
    ]
    cosine_ids, exhaustive_ids = (
        get_leaked_item_ids(
            find_leaks(
                make_documents(spark, texts),
                make_benchmark(spark, items),
                LeakThresholds(min_cosine=min_cosine),
            )
        )
        for min_cosine in (LeakThresholds.min_cosine, -100)
    )
    assert cosine_ids == exhaustive_ids == [[item_id] for item_id in range(40)]


def test_flags_loose_paraphrase_only_when_answer_is_nearby(spark):
    # Synthetic benchmark item.
    question = (
        "Which river flows through the old capital of the northern province of Velmora"
    )
    benchmark_df = spark.createDataFrame(
        [("q1", question, "the Ostrin")], "item_id string, text string, solution string"
    )
    paraphrase = "One river runs through the former capital of that province of Velmora"
    texts = [
        f"{paraphrase}: the Ostrin.",
        f"{paraphrase}.",
        f"{paraphrase}. {TextGenerator().text(500)} The Ostrin.",
        f"So: {question}?",
    ]
    result_rows = collect_sorted(
        find_leaks(make_documents(spark, texts), benchmark_df, answer="solution")
    )
    assert [
        [(leak.item_id, leak.answer_found) for leak in row.leaks] for row in result_rows
    ] == [
        [("q1", True)],
        [],
        [],
        [("q1", False)],
    ]


def test_flags_short_question_and_answer_only_when_close_together(spark):
    # Synthetic benchmark items.
    generator = TextGenerator()
    long_answer = TextGenerator(7).text(70)
    items = [
        (0, "Which river flows through Velmora?", "Ostrin"),
        (1, "Define quarling.", "Sorting dried reeds by their length"),
        (2, "Recite Tarvik's oath.", long_answer),
        (3, "Who founded Brindlemark?", "Ansa Korr"),
        (4, "Where does the Selvane rise?", None),
    ]
    benchmark_df = spark.createDataFrame(
        items, "item_id long, text string, solution string"
    )
    cases = {
        "Which river flows through Velmora? Ostrin.": [0],
        f"Question: which river flows through Velmora? {generator.text(25)} Answer: the Ostrin": [
            0
        ],
        "Which river runs through Velmora? The Ostrin.": [0],
        "Define quarling: sorting dried reeds by their length.": [1],
        f"Recite Tarvik's oath. {long_answer}": [2],
        "Which river flows through Velmora?": [],
        f"Which river flows through Velmora? {generator.text(500)} Ostrin.": [],
        "The Ostrin is a river that flows through meadows.": [],
        "Sorting dried reeds by their length.": [],
        long_answer: [],
        "Who founded Brindlemark? Ansa Korr.": [],
        "Where does the Selvane rise?": [],
    }
    texts = [
        *cases,
        *(
            f"{generator.text(offset)} {text} {generator.text(40)}"
            for offset in range(40, 56)
            for text in cases
        ),
    ]
    assert (
        get_leaked_item_ids(
            find_leaks(make_documents(spark, texts), benchmark_df, answer="solution")
        )
        == [*cases.values()] * 17
    )


def test_detects_all_short_items_among_long_items(spark):
    generator = TextGenerator(3)
    items = [
        (n, generator.text(1 + n % 5), generator.text(5 - n % 5 + n % 3))
        for n in range(150)
    ]
    items += [(n, generator.text(40), generator.text(3)) for n in range(150, 300)]
    benchmark_df = spark.createDataFrame(
        items, "item_id long, text string, solution string"
    )
    texts = [
        f"{generator.text(n)} {question}? Answer: {answer}. {generator.text(30)}"
        for n, question, answer in items
    ]
    leaked_ids = get_leaked_item_ids(
        find_leaks(make_documents(spark, texts), benchmark_df, answer="solution")
    )
    assert [
        item_id for item_id, leaks in enumerate(leaked_ids) if item_id not in leaks
    ] == []


def test_handles_edge_cases_ties_small_blocks_skew_and_long_documents(spark):
    generator = TextGenerator(5)
    common_item = generator.text(20)
    rare_item = generator.text(32)
    benchmark_df = make_benchmark(
        spark, [common_item, rare_item, rare_item, None, "", "one"]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generator.text(n)} {common_item}" for n in range(40)),
        f"{generator.text(200_000)} {rare_item}",
    ]
    result_df = find_leaks(
        make_documents(spark, texts), benchmark_df.union(benchmark_df), block_bytes=200
    )
    assert get_leaked_item_ids(result_df) == [[]] * len(EDGE_CASE_TEXTS) + [
        [0]
    ] * 40 + [[1, 2]]
    leak = result_df.filter(f"doc_id = {len(texts) - 1}").first().leaks[0]
    assert (texts[-1][leak.start : leak.end], leak.lcs_ratio, leak.cosine) == (
        rare_item,
        1,
        1,
    )


def test_handles_extra_columns_duplicates_and_empty_input(spark):
    item = TextGenerator().text(30)
    benchmark_df = make_benchmark(spark, [item])
    docs_df = with_conflicting_columns(make_documents(spark, ["clean", item]))
    cleaned_df = drop_contaminated(docs_df.union(docs_df), benchmark_df)
    assert rows(cleaned_df, "text") == {("clean",): 2}
    assert "Exchange" not in get_physical_plan(cleaned_df)
    assert_conflicting_columns_preserved(cleaned_df)
    assert_conflicting_columns_preserved(
        find_leaks(docs_df, make_benchmark(spark, [])).filter("NOT contaminated"),
        "leaks",
    )
    assert find_leaks(make_documents(spark, []), benchmark_df).collect() == []
