"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are compared in tiles. A tile holds a bounded number of sets from one size band, each with a hashed bitmap
sized to the band. Bitmap popcounts give an upper bound on a pair's overlap, and only pairs that pass this filter are
intersected as sorted arrays. Tiling whole bands would be quadratic in the corpus size, so candidates are pruned first:

1. Documents with identical sets are deduplicated into one node.
2. Similar sets must share one of their rarest few shingles (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
   Sets sharing such a shingle are compared by bitmap only. Candidate pairs are grouped into connected components.
3. Each component is compared on its full shingle arrays, so arrays are built and shuffled only for likely duplicates.

No step introduces false negatives. A tile returns a spanning forest and link counts, never its pairs. Unless all links
must be counted, a very large group of near duplicates is first compared against a sample of its members, and members
connected by that pass are not compared with each other.
"""

import functools
import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm import arrays, shingles
from starmill.llm.batches import (
    ColumnData,
    add_text_columns,
    map_batches,
    sum_over_texts,
    rebatch_by_group,
)
from starmill.llm.columns import row_key, unnest_columns, nest_columns
from starmill.operators.components import connected_components
from starmill.operators.joins import broadcast_if_small
from starmill.sources.scratch import Store, checkpoint_to_parquet, workspace

# A tile compares two blocks. Each block holds about BLOCK_SETS sets, or fewer if their shingle arrays are long.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20

# Band `b` covers set sizes in `(2 ** (b - 1), 2 ** b]`. The lowest band also covers all smaller sizes.
_MIN_BAND = 6
# A key with more than _CROWD_BLOCKS blocks is a hot key, first compared against a sample of about _SCOUTS members.
_CROWD_BLOCKS, _SCOUTS = 4, 16
_COMPARISON_BATCH_BYTES = 1 << 21
_SUMMARY_SCHEMA = "size int, fingerprint binary, prefix array<long>, bands array<struct<band: int, bitmap: binary>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if their shingles of `words` words have a Jaccard similarity of at least `percent`%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the percentage lies from 1 to 100."
            )

    def allows(
        self, difference_sizes: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the threshold, given the size of its symmetric difference."""
        return difference_sizes * (100 + self.percent) <= summed_sizes * (
            100 - self.percent
        )


def jaccard_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = True,
    block_sets: int = BLOCK_SETS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` and, if `count_links` is set, `n_links`.

    `component_id` is the smallest id in the row's connected component. `n_links` counts the other directly linked rows,
    including exact duplicates, and requires one comparison for every link between distinct sets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle length forms
    one shingle. Shingles are compared by 64-bit hash. The similarity threshold is inclusive.

    Null or blank texts have no shingles and no links. Long texts are not truncated. Duplicate rows are linked and
    preserved in the output. Rows with null ids are linked normally, but `component_id` is null only if every id in the
    component is null. Other columns are ignored, and empty input gives empty output. `block_sets` affects only the
    execution plan, never the result.
    """
    return _assign_components(
        documents, similarity, count_links, block_sets, id_column, text
    ).select(
        F.col("row.id").alias(id_column),
        F.col("size").cast("long").alias("n_shingles"),
        F.col("leader.id").alias("component_id"),
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `jaccard_groups` component, with its original columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties on id are broken by a hash of the row content.
    Rows with no words belong to no group and are all kept.
    """
    linked = _assign_components(
        documents, similarity, False, BLOCK_SETS, id_column, text
    ).filter("n_links > 0")
    is_leader = F.col("row") == F.col("leader")
    key_counts = linked.groupBy("row").agg(
        F.bool_or(is_leader).alias("stays"), F.count("*").alias("repeats")
    )
    duplicate_keys = broadcast_if_small(
        checkpoint_to_parquet(
            key_counts.filter("NOT stays OR repeats > 1").select("row", "stays")
        )
    )

    keyed = nest_columns(documents, row=row_key(id_column, text))
    repeated_leaders = keyed.join(duplicate_keys.filter("stays"), "row", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("row").orderBy(F.xxhash64(F.to_json("own")))
    )
    unique_leaders = (
        repeated_leaders.withColumn("number", row_number)
        .filter("number = 1")
        .drop("number")
    )
    return unnest_columns(
        keyed.join(duplicate_keys, "row", "left_anti").unionByName(unique_leaders)
    )


def _assign_components(
    documents: DataFrame,
    rule: SimilarityConfig,
    count_links: bool,
    block_sets: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return each `row` key with its set `size`, component representative (`leader`) and links found (`n_links`)."""
    texts = documents.select(
        F.col(text).cast("string").alias("text"), row_key(id_column, text).alias("row")
    )
    count_shingles = functools.partial(shingles.count_shingles, rule.words)
    rarity = shingles.frequency_ranks(
        sum_over_texts(texts.select("text"), count_shingles, 1 << shingles.COUNTER_BITS)
    )

    with workspace(documents.sparkSession) as store:
        summarise = functools.partial(_summarise_shingle_sets, rule, rarity)
        summaries = store(
            add_text_columns(texts, F.col("text"), summarise, _SUMMARY_SCHEMA).drop(
                "text"
            )
        )
        nodes = store(_deduplicate_sets(summaries))

        bitmaps = nodes.select("node", "size", "copies", F.inline("bands"))
        bitmap_comparator = _TiledComparator(
            rule,
            block_sets,
            64 * BLOCK_SHINGLES,
            functools.partial(_with_bitmaps, bitmaps),
            store,
        )
        candidate_groups = _merge_forests(
            bitmap_comparator.connect(_find_prefix_candidates(nodes, store)), store
        )
        members = store(
            nodes.drop("prefix", "bands").join(
                candidate_groups.toDF("node", "key"), "node"
            )
        )

        sets = _build_shingle_sets(
            texts.join(
                broadcast_if_small(members.select("first.row")), "row", "left_semi"
            ),
            rule,
            rarity,
        )
        exact_comparator = _TiledComparator(
            rule,
            block_sets,
            BLOCK_SHINGLES,
            lambda tiles: tiles.join(sets, "fingerprint"),
            store,
        )
        links = store(
            exact_comparator.compare(members)
            if count_links
            else exact_comparator.connect(members)
        )
        return checkpoint_to_parquet(_label_rows(summaries, nodes, links, store))


def _summarise_shingle_sets(
    rule: SimilarityConfig, rarity: np.ndarray, texts: pa.Array
) -> ColumnData:
    sets = shingles.shingle_sets(texts, rule.words, rarity)
    sizes = sets.sizes
    prefixes = sets.heads(
        np.arange(len(sizes)),
        np.minimum(sizes * (100 - rule.percent) // 100 + 1, sizes),
    )
    # Replicate each set into the higher size bands that could contain a match.
    band_counts = _size_band(sizes * 100 // rule.percent) - _size_band(sizes) + 1
    bands = arrays.concat_ranges(_size_band(sizes), band_counts)
    set_indices = arrays.owners(band_counts)
    bitmaps = arrays.to_binary(
        *sets.heads(set_indices, sizes[set_indices]).bitmaps(1 << bands)
    )
    return {
        "size": sizes,
        "fingerprint": sets.fingerprints(),
        "prefix": arrays.to_lists(prefixes.values.view(np.int64), prefixes.bounds),
        "bands": arrays.to_struct_lists(
            arrays.lengths_to_offsets(band_counts), band=bands, bitmap=bitmaps
        ),
    }


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_BAND).astype(np.int64)


def _size_band_column(size_expr: str) -> Column:
    return F.expr(f"greatest(length(bin({size_expr} - 1)), {_MIN_BAND})")


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty set, with its row count (`copies`) and its `first` row."""
    first_row = F.min(F.struct(F.col("row.id").isNull().alias("unnamed"), "row")).alias(
        "first"
    )
    set_columns = (
        F.any_value(name).alias(name) for name in ("size", "prefix", "bands")
    )
    sets = (
        summaries.filter("size > 0")
        .groupBy("fingerprint")
        .agg(first_row, F.count("*").alias("copies"), *set_columns)
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _find_prefix_candidates(nodes: DataFrame, store: Store) -> DataFrame:
    """Return one row per node and prefix shingle (`key`), keeping only shingles found in more than one prefix."""
    entries = nodes.select("node", "size", F.explode("prefix").alias("key"))
    shared_keys = store(
        entries.groupBy("key").count().filter("count > 1").select("key")
    )
    return store(entries.join(shared_keys, "key", "left_semi"))


def _with_bitmaps(bitmaps: DataFrame, tiles: DataFrame) -> DataFrame:
    # Near duplicates share many prefix shingles, so deduplicate tiles with identical members to compare them only once.
    tile_members = tiles.groupBy("band", "tile").agg(
        F.sort_array(F.collect_list(F.struct("node", "side"))).alias("seats")
    )
    distinct_tiles = (
        tile_members.drop("tile")
        .distinct()
        .select("band", F.xxhash64("seats").alias("tile"), "seats")
    )
    return distinct_tiles.select("band", "tile", F.inline("seats")).join(
        bitmaps, ["node", "band"]
    )


def _build_shingle_sets(
    texts: DataFrame, rule: SimilarityConfig, rarity: np.ndarray
) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> ColumnData:
        sets = shingles.shingle_sets(batch, rule.words, rarity)
        return {"fingerprint": sets.fingerprints(), "shingles": arrays.to_binary(*sets)}

    with_shingles = add_text_columns(
        texts, F.col("text"), compute_shingles, "fingerprint binary, shingles binary"
    )
    return with_shingles.select("fingerprint", "shingles").dropDuplicates(
        ["fingerprint"]
    )


@dataclass(frozen=True)
class _TiledComparator:
    """Compares nodes that share a `key`, tile by tile. `fill` joins their bitmaps or shingle arrays onto the tiles."""

    rule: SimilarityConfig
    block_sets: int
    block_shingles: int
    fill: Callable[[DataFrame], DataFrame]
    store: Store

    def compare(
        self, members: DataFrame, is_passive: Column | None = None
    ) -> DataFrame:
        """Return spanning forests over all links, skipping pairs in which both members satisfy `is_passive`."""
        flagged = members.withColumn(
            "passive", F.lit(False) if is_passive is None else is_passive
        )
        return _compare_tiles(self.fill(self._tiles(flagged)), self.rule)

    def connect(self, members: DataFrame) -> DataFrame:
        """Return spanning forests with the same components as `compare`, without counting every link."""
        hot_keys = self.store(
            members.groupBy("key")
            .count()
            .filter(F.col("count") > _CROWD_BLOCKS * self.block_sets)
        )
        if hot_keys.isEmpty():
            return self.compare(members)
        hot_members = self.store(members.join(hot_keys, "key"))
        sample_forests = self.store(
            self.compare(
                hot_members, F.pmod(F.xxhash64("key", "node"), "count") >= _SCOUTS
            )
        )
        labelled = self.store(
            hot_members.select("key", "node").join(
                _merge_forests(sample_forests, self.store), "node"
            )
        )
        component_sizes = labelled.groupBy("key", "component").count()
        largest = self.store(
            component_sizes.groupBy("key").agg(
                F.max_by("component", "count").alias("component")
            )
        )
        with_component = self.store(
            members.join(
                labelled.join(largest, ["key", "component"]), ["key", "node"], "left"
            )
        )
        return sample_forests.union(
            self.compare(with_component, F.col("component").isNotNull())
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to tiles so that each eligible pair is compared once.

        A pair is eligible if its members share a key, have compatible sizes and are not both passive. The members of
        each key and band are hash-partitioned into blocks, active blocks first. A tile is one block (`side` 0) or two
        (sides -1 and 1).
        """
        bands = F.sequence(
            _size_band_column("size"),
            _size_band_column(f"size * 100L div {self.rule.percent}"),
        )
        banded = members.withColumn("band", F.explode(bands))
        is_passive = F.col("passive")
        capacity = F.least(
            F.lit(self.block_sets), F.ceil(self.block_shingles / F.pow(2, "band"))
        )
        block_counts = banded.groupBy("key", "band").agg(
            F.ceil(F.count_if(~is_passive) / capacity).alias("active_blocks"),
            F.ceil(F.count_if(is_passive) / capacity).alias("passive_blocks"),
            (
                (F.count("*") > 1)
                & F.bool_or(_size_band_column("size") == F.col("band"))
            ).alias("has_pair"),
        )
        eligible = banded.join(
            self.store(block_counts.filter("has_pair AND active_blocks > 0")),
            ["key", "band"],
        )

        node_hash = F.xxhash64("node")
        active_blocks = F.col("active_blocks")
        block_id = F.when(
            is_passive, active_blocks + F.pmod(node_hash, "passive_blocks")
        ).otherwise(F.pmod(node_hash, active_blocks))
        num_paired_blocks = active_blocks + F.when(is_passive, 0).otherwise(
            F.col("passive_blocks")
        )
        replicated = eligible.withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
        )
        tile_id = F.xxhash64(
            "key", F.least(block_id, "other"), F.greatest(block_id, "other")
        )
        return replicated.withColumns(
            {"tile": tile_id, "side": F.signum(block_id - F.col("other")).cast("int")}
        )


def _compare_tiles(tile_members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return, per tile, each linked `node` with its spanning tree `root` and its number of linked rows (`links`)."""
    payload_column = "shingles" if "shingles" in tile_members.columns else "bitmap"

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnData]:
        for batch in rebatch_by_group(batches, ["band", "tile"]):
            for band in pc.unique(batch["band"]):
                rows = batch.filter(pc.equal(batch["band"], band))
                offsets = np.append(
                    np.flatnonzero(arrays.change_mask(rows["tile"].to_numpy())),
                    len(rows),
                )
                tile_bytes = arrays.reduce_lists(
                    pc.binary_length(rows[payload_column]).to_numpy(), offsets
                )
                for tiles in arrays.slice_by_weight(
                    tile_bytes, _COMPARISON_BATCH_BYTES
                ):
                    chunk = rows[offsets[tiles.start] : offsets[tiles.stop]]
                    yield _build_spanning_forest(
                        chunk, _find_similar_pairs(chunk, band.as_py(), rule)
                    )

    projected = tile_members.select(
        "band", "tile", "node", "side", "size", "copies", payload_column
    )
    ordered = projected.repartition("band", "tile").sortWithinPartitions(
        "band", "tile", "size"
    )
    return map_batches(ordered, compare_batches, "node long, root long, links long")


def _find_similar_pairs(
    rows: pa.RecordBatch, band: int, rule: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs that pass the size filter, the bitmap filter and, given shingle arrays, the exact check."""
    tiles = np.cumsum(arrays.change_mask(rows["tile"].to_numpy())) - 1
    sizes = rows["size"].to_numpy().astype(np.int64)
    sides = rows["side"].to_numpy()
    if "shingles" in rows.column_names:
        sets = shingles.Sets(*arrays.from_binary(rows["shingles"], np.uint64))
        bitmap_words = sets.bitmaps(np.full(len(rows), 1 << band))[0]
        exact_counters = [shingles.SymmetricDifferences(sets, tiles)]
    else:
        bitmap_words = arrays.from_binary(rows["bitmap"], np.uint64)[0]
        exact_counters = []
    bitmaps = bitmap_words.reshape(len(rows), -1)
    in_band = _size_band(sizes) == band

    def count_differing_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            bitmaps.take(left, axis=0) ^ bitmaps.take(right, axis=0)
        ).sum(axis=1, dtype=np.int64)

    # Rows are sorted by size within a tile, so a row's candidate matches immediately follow it.
    max_match_sizes = np.minimum(sizes * 100 // rule.percent, 1 << band)
    ends = np.searchsorted(tiles << 32 | sizes, tiles << 32 | max_match_sizes, "right")
    pending = np.arange(len(rows))
    for offset in itertools.count(1):
        pending = pending[pending + offset < ends[pending]]
        if not len(pending):
            return
        left = pending[
            in_band[pending + offset] & (sides[pending] == -sides[pending + offset])
        ]
        for count_differences in (count_differing_bits, *exact_counters):
            left = left[
                rule.allows(
                    count_differences(left, left + offset),
                    sizes[left] + sizes[left + offset],
                )
            ]
        yield left, left + offset


def _build_spanning_forest(
    rows: pa.RecordBatch, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> ColumnData:
    nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
    copies = rows["copies"].to_numpy()
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in pairs:
        endpoints = node_indices[np.stack([left, right])]
        np.add.at(link_counts, endpoints.ravel(), copies[np.concatenate([right, left])])
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    is_linked = link_counts > 0
    return {
        "node": nodes[is_linked],
        "root": nodes[roots[is_linked]],
        "links": link_counts[is_linked],
    }


def _merge_forests(forests: DataFrame, store: Store) -> DataFrame:
    edges = forests.filter("node != root").selectExpr("root AS src", "node AS dst")
    return connected_components(store(edges.distinct()))


def _label_rows(
    summaries: DataFrame, nodes: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    linked_nodes = _merge_forests(links, store).join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    labelled_nodes = nodes.join(linked_nodes, "node", "left").select(
        "fingerprint",
        "first",
        F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    duplicate_nodes = store(labelled_nodes.filter("n_links > 0"))
    leaders = store(
        duplicate_nodes.groupBy("component").agg(F.min("first")["row"].alias("leader"))
    )
    return summaries.join(
        duplicate_nodes.join(leaders, "component"), "fingerprint", "left"
    ).select(
        "row",
        "size",
        F.coalesce("leader", "row").alias("leader"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
