"""Main text extraction for web pages, using a minimum cut to separate content from boilerplate.

Each text block is a graph node. Its classifier log-odds set the capacity of an edge from the source (content) or to the
sink (boilerplate). Blocks that are adjacent or share a container are connected by smoothness edges, weighted more
heavily the closer they are in the DOM tree. Maximum flow gives the minimum-cost labelling of the page (Greig, Porteous
and Seheult, 1989), so a short line in an article is kept while a long line in a sidebar is dropped.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.batches import ColumnData, add_text_columns, map_batches
from starmill.llm.html_blocks import Block, Element, Region, parse_blocks
from starmill.llm.text import decode_texts

MAX_TRAINING_PAGES = 2_000

# Feature weights before training, in log-odds. Feature values are in [0, 1].
PRIOR_WEIGHTS = {
    "bias": -4.5,
    "length": 2.5,
    "link_share": -5.0,
    "ends_sentence": 0.5,
    "container_share": 3.5,
    "under_headline": 1.5,
}
# Additional log-odds for each markup region.
REGION_LOG_ODDS = {
    Region.UNMARKED: 0.0,
    Region.MAIN: 1.5,
    Region.ARTICLE: 6.0,
    Region.FURNITURE: -15.0,
}

_MAX_FEATURE_LOG_ODDS = 5.0
# Penalties for giving two blocks different labels, in log-odds.
_NEIGHBOUR_COST, _CONTAINER_COST = 3.0, 1.0
_MAX_TREE_DISTANCE = 8
_UNITS_PER_NAT = 100
# Pages with semantic markup are a biased sample, so cap their total training weight at this many blocks.
_EVIDENCE_BLOCKS = 200


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression over the features named in `PRIOR_WEIGHTS`."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    def extract(self, pages: DataFrame, *, html: str = "html") -> DataFrame:
        """Add `text`, `n_chars` (in code points), `n_blocks` and `n_content_blocks` without a shuffle.

        `text` contains the content blocks in page order, one per line. It is empty for null, empty or all-boilerplate
        pages. Pages are never truncated by length or depth, and ties are resolved as boilerplate. Rows are processed
        independently, duplicates are preserved, and empty input gives empty output. Existing columns with the same
        names are overwritten.
        """
        schema = "text string, n_chars long, n_blocks long, n_content_blocks long"
        return add_text_columns(pages, F.col(html), self._extract, schema)

    def _extract(self, pages: pa.Array) -> ColumnData:
        rows = []
        for blocks in map(parse_blocks, decode_texts(pages)):
            content_mask = minimum_cut(self._gains(blocks), _smoothness_edges(blocks))
            text = "\n".join(
                block.text
                for block, is_content in zip(blocks, content_mask, strict=True)
                if is_content
            )
            rows.append((text, len(text), len(blocks), sum(content_mask)))
        return dict(
            zip(
                ("text", "n_chars", "n_blocks", "n_content_blocks"),
                zip(*rows, strict=True),
                strict=True,
            )
        )

    def _gains(self, blocks: Sequence[Block]) -> list[int]:
        # If the markup around the headline identifies the article, penalise blocks outside that region.
        headline_scores = (
            REGION_LOG_ODDS[block.element.region]
            for block in blocks
            if block.element.tag == "h1"
        )
        gains, baseline = [], max([0, *headline_scores])
        for block, features in zip(blocks, _extract_features(blocks), strict=True):
            logit = sum(
                weight * feature
                for weight, feature in zip(self.weights, features, strict=True)
            )
            region_score = REGION_LOG_ODDS[block.element.region]
            # A list of links gets no bonus for being inside the article.
            region_score = (
                region_score * (1 - block.link_share)
                if region_score >= baseline
                else region_score - baseline
            )
            gains.append(
                round(
                    _UNITS_PER_NAT
                    * (
                        max(-_MAX_FEATURE_LOG_ODDS, min(logit, _MAX_FEATURE_LOG_ODDS))
                        + region_score
                    )
                )
            )
        return gains


def fit_block_classifier(
    pages: DataFrame,
    *,
    max_training_pages: int = MAX_TRAINING_PAGES,
    html: str = "html",
) -> BlockClassifier:
    """Fit a classifier on a deterministic random sample of up to `max_training_pages` distinct, unlabelled pages.

    Semantic markup (articles versus menus, footers and so on) provides weak labels for classifying pages that lack it.
    The weights are regularised towards `PRIOR_WEIGHTS`, which are used unchanged if either class has no examples.
    """
    hashed_df = pages.select(
        F.xxhash64(html).alias("draw"), F.col(html).cast("string").alias("html")
    )
    sample_keys_df = F.broadcast(
        hashed_df.select("draw").distinct().orderBy("draw").limit(max_training_pages)
    )
    sample_df = hashed_df.join(sample_keys_df, "draw").select("html").distinct()
    examples_df = map_batches(
        sample_df, _weakly_labelled_examples, "features array<double>, content boolean"
    )
    example_counts = sorted(
        examples_df.groupBy("features", "content").count().collect()
    )
    if len({row.content for row in example_counts}) < 2:
        return BlockClassifier()

    features, labels, counts = map(np.array, zip(*example_counts, strict=True))
    counts = counts * min(_EVIDENCE_BLOCKS / counts.sum(), 1)
    weights = prior = np.array(BlockClassifier().weights)
    # Using a fixed bound on the Hessian guarantees that each step improves the fit (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(
        (features.T * counts) @ features / 4 + np.eye(len(prior))
    )
    for _ in range(200):
        residuals = labels - 1 / (1 + np.exp(-features @ weights))
        weights = weights + inv_hessian_bound @ (
            features.T @ (counts * residuals) - (weights - prior)
        )
    return BlockClassifier(tuple(weights.tolist()))


def minimum_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximises total `gains` minus the cost of the cut edges.

    A positive gain is capacity from the source and a negative gain is capacity to the sink. Flow follows shortest
    augmenting paths. Nodes that cannot reach the sink stay on the source side and are skipped in later searches.
    """
    excess = list(gains)
    source_side = [False] * len(gains)
    residual: list[Counter] = [Counter() for _ in gains]
    for u, v, cost in edges:
        residual[u][v] += cost
        residual[v][u] += cost

    for start in range(len(gains)):
        while excess[start] > 0 and not source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if end is None:
                for node in predecessors:
                    source_side[node] = True
                continue
            path = [end]
            while path[-1] != start:
                path.append(predecessors[path[-1]])
            flow = min(
                excess[start],
                -excess[end],
                *(residual[u][v] for v, u in pairwise(path)),
            )
            excess[start] -= flow
            excess[end] += flow
            for v, u in pairwise(path):
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[Counter], source_side: list[bool]
) -> tuple[dict, int | None]:
    """Return the BFS predecessor map and the nearest node with residual capacity to the sink, if any."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            return predecessors, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return predecessors, None


def _find_containers(blocks: Sequence[Block]) -> list[Element | None]:
    """Return each block's own element if it holds several blocks and is not a `p` or `li`, otherwise its container."""
    block_counts = Counter(block.element for block in blocks) + Counter(
        block.element.container for block in blocks
    )
    elements = (block.element for block in blocks)
    return [
        (
            el
            if el.tag != "p" and el.tag != "li" and block_counts[el] > 1
            else el.container
        )
        for el in elements
    ]


def _extract_features(blocks: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    prose_chars = Counter()
    headline_containers = set()
    containers = _find_containers(blocks)
    for block, container in zip(blocks, containers, strict=True):
        if block.element.region != Region.FURNITURE:
            prose_chars[container] += len(block.text) * (1 - block.link_share)
            if block.element.tag == "h1":
                headline_containers.add(container)
    max_chars = max([1, *prose_chars.values()])
    headline_containers = headline_containers or {
        container for container, chars in prose_chars.items() if chars == max_chars
    }
    for block, container in zip(blocks, containers, strict=True):
        length = min(math.log(len(block.text), 400), 1)
        ends_sentence = block.text[-1] in '.!?…。"”»'
        yield 1, length, block.link_share, ends_sentence, prose_chars[
            container
        ] / max_chars, container in headline_containers


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    for index, (block, next_block) in enumerate(pairwise(blocks)):
        distance = _tree_distance(block.element, next_block.element)
        yield index, index + 1, round(
            _UNITS_PER_NAT * _NEIGHBOUR_COST / 2 ** max(distance - 1, 1)
        )
    last_index = {}
    for index, container in enumerate(_find_containers(blocks)):
        # Skip known boilerplate so that the paragraphs on either side of an advert stay connected.
        if blocks[index].element.region != Region.FURNITURE:
            if container in last_index:
                yield last_index[container], index, round(
                    _UNITS_PER_NAT * _CONTAINER_COST
                )
            last_index[container] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _weakly_labelled_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnData]:
    for batch in batches:
        features, labels = [], []
        for blocks in map(parse_blocks, decode_texts(batch["html"])):
            for block, values in zip(blocks, _extract_features(blocks), strict=True):
                if block.element.region >= Region.ARTICLE:
                    # Rounding bounds the number of distinct examples.
                    features.append([round(float(value), 1) for value in values])
                    labels.append(
                        block.element.region == Region.ARTICLE
                        and block.link_share < 0.5
                    )
        yield {"features": features, "content": labels}
