"""Tests for tokenization and packing against a reference tokenizer and a sequential deficit round-robin."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from starmill.llm import tokens
from starmill.llm.packing import RoundRobinSchedule, assemble_windows, pack_mixture
from starmill.llm.tokens import Vocabulary
from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, with_conflicting_columns

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
DOCUMENT_SCHEMA = "doc_id long, source string, text string"

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def load_tokenizer(filename: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def assert_encodings_match(
    vocabulary: Vocabulary, tokenizer: Tokenizer, texts: list[str | None]
) -> None:
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def simulate_round_robin(
    sizes: list[int], quanta: list[float], packet_size: int
) -> list[int]:
    """Simulate deficit round-robin and return each token's queue index in service order."""
    remaining = list(sizes)
    deficits = [0.0] * len(sizes)
    service_order = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= packet_size and remaining[queue]:
                service_order += [queue] * min(packet_size, remaining[queue])
                remaining[queue] -= min(packet_size, remaining[queue])
                deficits[queue] -= packet_size
    return service_order


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_cached_word_encodings_match_reference_tokenizer(name, monkeypatch):
    vocabulary = Vocabulary(name)
    tokenizer = load_tokenizer(name)
    assert_encodings_match(
        vocabulary, tokenizer, [*EDGE_CASE_TEXTS, TextGenerator().text(3000)]
    )
    monkeypatch.setattr(tokens, "_MEMORY_IDS", 2000)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.text(" \n\t\xa0aB's1~.é́日😀") | st.text(), min_size=1, max_size=5)
    )
    def check_generated_texts(texts):
        assert_encodings_match(vocabulary, tokenizer, texts)

    check_generated_texts()


def test_encodes_whole_texts_when_tokenizer_crosses_word_boundaries(tmp_path):
    tokenizer = load_tokenizer(BYTES)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert_encodings_match(
        Vocabulary(path), tokenizer, [*EDGE_CASE_TEXTS, "one\n\ntwo\nthree"]
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.integers(1, 160)), min_size=1, max_size=5
    ),
    st.integers(1, 40),
    st.sampled_from([1, 1, 4, 32]),
)
def test_closed_form_schedule_matches_sequential_deficit_round_robin(
    queues, window_size, packet_size
):
    sizes = [size for size, _ in queues]
    quanta = [eighths / 8 for _, eighths in queues]
    service_order = np.array(simulate_round_robin(sizes, quanta, packet_size))
    schedule = RoundRobinSchedule(
        np.array(sizes), np.array(quanta), window_size, packet_size
    )
    for queue, size in enumerate(sizes):
        window_ids, run_starts = np.unique(
            np.flatnonzero(service_order == queue) // window_size, return_index=True
        )
        offsets = [
            (service_order[window_id * window_size :][:window_size] < queue).sum()
            for window_id in window_ids
        ]
        actual = schedule.runs(queue, np.array([0]), np.array([size]))
        assert [column.tolist() for column in actual] == [
            window_ids.tolist(),
            run_starts.tolist(),
            offsets,
        ]


def test_pieces_reconstruct_documents_and_fill_windows(spark):
    generator = TextGenerator()
    tokenizer = load_tokenizer(WORDS)
    texts = [
        *EDGE_CASE_TEXTS,
        generator.text(60_000),
        *(generator.text(word_count) for word_count in range(200)),
    ]
    records = [
        (doc_id, generator.random.choice(["a", "a", "b", "c", "d", None]), text)
        for doc_id, text in enumerate(texts)
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(records, DOCUMENT_SCHEMA)
    )
    pieces_df = pack_mixture(
        documents_df, Vocabulary(WORDS), end_id=1, window=256, max_queues=3
    )

    ids_by_doc = defaultdict(list)
    windows = {
        row.sequence_id: row
        for row in assemble_windows(pieces_df, pad_id=0, window=256).collect()
    }
    for piece in pieces_df.orderBy("doc_id", "start").collect():
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids = windows[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
        assert ids == np.frombuffer(piece.ids, "<u4").tolist()
        ids_by_doc[piece.doc_id] += ids
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in enumerate(texts)
    }
    full_windows, remainder = divmod(sum(map(len, ids_by_doc.values())), 256)
    assert [
        sum(windows[sequence_id].piece_lengths) for sequence_id in range(len(windows))
    ] == [256] * full_windows + [remainder]


def test_windows_match_target_proportions_regardless_of_partitioning(
    spark, large_tables
):
    generator = TextGenerator()
    records = [(doc_id, "abc"[doc_id % 3], generator.text(100)) for doc_id in range(90)]
    options = {"end_id": 1, "window": 100, "proportions": {"a": 0.505, "b": 0.33}}
    documents_df = spark.createDataFrame(records, DOCUMENT_SCHEMA)
    pieces_df = pack_mixture(documents_df.repartition(7), Vocabulary(WORDS), **options)
    assert rows(pieces_df) == rows(
        pack_mixture(documents_df.coalesce(1), Vocabulary(WORDS), **options)
    )

    token_counts = np.array(
        sorted(
            pieces_df.groupBy("sequence_id")
            .pivot("source")
            .sum("length")
            .fillna(0)
            .collect()
        )
    )
    full_mixture_counts = token_counts[token_counts[:, 1] > 0][:-2, 1:]
    assert len(full_mixture_counts) > 100
    # Deficits carry over between rounds, so rounding errors do not accumulate.
    assert np.abs((full_mixture_counts - [50.5, 33, 16.5]).cumsum(axis=0)).max() <= 3
    assert (
        np.abs(
            token_counts[len(full_mixture_counts) + 3 :][:20, 1:].mean(axis=0)
            - [0, 66.7, 33.3]
        ).max()
        < 2
    )


def count_surplus_tokens(pieces_df, window_size: int) -> np.ndarray:
    """Return each source's token count per full window minus the count expected from its corpus share."""
    lengths_pdf = (
        pieces_df.select("sequence_id", "source", "length").fillna("").toPandas()
    )
    token_counts = lengths_pdf.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    ).to_numpy()
    assert (token_counts[:-1].sum(axis=1) == window_size).all()
    return (
        token_counts[:-1] - window_size * token_counts.sum(axis=0) / token_counts.sum()
    )


def test_windows_preserve_proportions_with_hundreds_of_sources(spark, large_tables):
    generator = TextGenerator()
    sources = [None, *(f"host{i}" for i in range(299))]
    records = [
        (doc_id, sources[doc_id % 300], generator.text(80)) for doc_id in range(900)
    ]
    pieces_df = pack_mixture(
        spark.createDataFrame(records, DOCUMENT_SCHEMA), Vocabulary(WORDS), end_id=1
    )
    surplus = count_surplus_tokens(pieces_df, 2048)
    # Each source gets about 7 tokens per window, and a window boundary may defer one round-robin turn.
    assert np.abs(surplus).max() < 10
    assert np.abs(surplus.cumsum(axis=0)).max() < 10
    assert np.abs(surplus).mean() < 1


def test_sources_below_one_token_per_window_do_not_starve_larger_sources(spark):
    records = [(i, f"small{i}", "the the the") for i in range(2000)]
    records += [(-i, f"large{i}", " ".join(["the"] * 399)) for i in range(1, 21)]
    documents_df = spark.createDataFrame(records, DOCUMENT_SCHEMA)
    surplus = count_surplus_tokens(
        pack_mixture(
            documents_df, Vocabulary(WORDS), end_id=1, window=400, max_queues=2
        ),
        400,
    )
    # Each large source's share is 10 tokens per window.
    assert np.abs(surplus.cumsum(axis=0)).max() <= 11


@pytest.mark.parametrize("packet", [1, 16])
def test_small_sources_preserve_order_and_duplicates_regardless_of_partitioning(
    spark, large_tables, packet
):
    generator = TextGenerator()
    records = [(i or None, f"host{i % 30}", generator.text(i)) for i in range(120)]
    documents_df = spark.createDataFrame(records + records[:40], DOCUMENT_SCHEMA)
    options = {
        "end_id": 1,
        "window": 128,
        "packet": packet,
        "proportions": {"host1": 0.3},
    }
    pieces_df = pack_mixture(
        documents_df.repartition(7), Vocabulary(WORDS), max_queues=0, **options
    )
    assert rows(pieces_df) == rows(
        pack_mixture(
            documents_df.coalesce(1), Vocabulary(WORDS), max_queues=0, **options
        )
    )

    def collect_token_streams(packed_df) -> dict[str, bytes]:
        ids_by_source = defaultdict(bytes)
        global_offset = 0
        for piece in packed_df.orderBy("sequence_id", "offset").collect():
            assert (piece.sequence_id, piece.offset) == divmod(global_offset, 128)
            ids_by_source[piece.source] += piece.ids
            global_offset += piece.length
        return ids_by_source

    assert collect_token_streams(pieces_df).keys() == {
        source for _, source, _ in records
    }
    single_source_df = pack_mixture(
        documents_df.where("source = 'host0'"),
        Vocabulary(WORDS),
        end_id=1,
        window=128,
        max_queues=0,
    )
    assert (
        collect_token_streams(pieces_df)["host0"]
        == collect_token_streams(single_source_df)["host0"]
    )


def test_handles_duplicates_null_ids_empty_input_and_invalid_proportions(spark):
    def pack(records: list[tuple], **options):
        return pack_mixture(
            spark.createDataFrame(records, DOCUMENT_SCHEMA),
            Vocabulary(WORDS),
            end_id=1,
            **options,
        )

    pieces_df = pack([(1, "a", "the"), (1, "a", "the"), (None, "a", "the")])
    assert rows(pieces_df, "offset", "length") == Counter([(0, 2), (2, 2), (4, 2)])
    assert pack([]).collect() == []
    with pytest.raises(ValueError, match="leave room"):
        pack([(1, "a", "x"), (2, "b", "y")], proportions={"a": 1.0})
