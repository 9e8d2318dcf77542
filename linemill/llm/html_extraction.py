"""Main text extraction from web pages, using a minimum cut to remove boilerplate.

Each block of a page is a graph node. Its terminal capacities are the log-odds that it is content,
based on its text and surrounding markup. Edges between adjacent blocks and between siblings
penalize assigning them different labels. As a result, a short line inside an article is kept,
while a long line inside a menu is dropped.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.documents import bounded_sample, clean_text
from linemill.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    MarkupRole,
    split_blocks,
)
from linemill.llm.min_cut import min_cut_labels
from linemill.llm.workers import arrow_batch_udf, prepare_workers

# Log-odds adjustments for a block's markup role, or for being outside the main content region.
_ROLE_LOG_ODDS = {
    MarkupRole.ARTICLE: 3.5,
    MarkupRole.MAIN: 2.5,
    MarkupRole.NONE: 0.0,
    MarkupRole.FURNITURE: -8.0,
}
_OUTSIDE_CONTENT_LOG_ODDS = -4.5

# Clamp text log-odds so they cannot override clear markup, except for link-heavy blocks.
_TEXT_LOG_ODDS_RANGE = (-2.0, 3.0)
_LINK_TEXT_LOG_ODDS = -4.0

# A role must exceed this share of the non-link text outside boilerplate to be the main content.
_MIN_CONTENT_SHARE = 0.25

# Edge weights in log-odds, and the discount factor for edges that cross a markup boundary.
_ADJACENCY = 1.5
_SIBLING = 1.0
_ACROSS_BORDER = 0.1
_MAX_TREE_DISTANCE = 8
_CAPACITY_SCALE = 100

_PRIOR_STRENGTH = 20.0
_FIT_ITERATIONS = 500


@dataclass(frozen=True)
class BlockClassifier:
    """A logistic regression model of whether a block is content, ignoring surrounding markup.

    The weights are, in order: intercept, log length, link density, and indicators for
    sentence-ending punctuation, paragraphs and headings.
    """

    weights: tuple[float, ...] = (-5.5, 0.8, -5.0, 0.7, 1.0, 1.5)

    def odds(self, block: Block) -> float:
        """Return the log-odds that a block is content, clamped to the range allowed for text."""
        log_odds = sum(
            weight * value
            for weight, value in zip(self.weights, _extract_features(block))
        )
        low, high = _TEXT_LOG_ODDS_RANGE
        return min(max(log_odds, low + _LINK_TEXT_LOG_ODDS * block.link_share**2), high)


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for every row, with one block per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. The text is empty if ``html`` is null or has no content. Malformed HTML is parsed on
    a best-effort basis. No shuffle is required.
    """
    prepare_workers(pages.sparkSession)

    @arrow_batch_udf("string")
    def extract_text(batch: pa.Array) -> Iterator[str]:
        return (extract_page_text(html.as_py(), classifier) for html in batch)

    return pages.select(
        "page_id", "url", extract_text(clean_text("html")).alias("text")
    )


def train_block_classifier(pages: DataFrame, max_pages: int = 1_000) -> BlockClassifier:
    """Train the classifier on a crawl, using semantic content markup as weak labels.

    The model generalizes to pages without such markup. At most ``max_pages`` are sampled by a hash
    of their ID. Features are discretized, so only aggregated counts are collected to the driver.
    The default weights serve as the prior and are returned if no page has content markup.
    """
    prepare_workers(pages.sparkSession)

    @arrow_batch_udf("array<struct<features: array<double>, is_content: boolean>>")
    def build_examples(batch: pa.Array) -> Iterator[list[tuple]]:
        for html in batch:
            blocks = split_blocks(html.as_py())
            examples = [
                (_extract_features(b), log_odds > 0)
                for b, log_odds in zip(blocks, _markup_log_odds(blocks))
            ]
            yield examples if any(is_content for _, is_content in examples) else []

    sample = bounded_sample(pages.select("page_id", "html"), "page_id", max_pages)
    counts = (
        sample.select(F.inline(build_examples(clean_text("html"))))
        .groupBy("features")
        .agg(F.count_if("is_content"), F.count("*"))
        .collect()
    )
    return (
        _fit_classifier(*map(np.array, zip(*sorted(counts))))
        if counts
        else BlockClassifier()
    )


def extract_page_text(
    html: str, classifier: BlockClassifier = BlockClassifier()
) -> str:
    """Return the text of the blocks that the minimum cut labels as content in a single page."""
    blocks = split_blocks(html)
    markup_scores = _markup_log_odds(blocks)
    terminal_capacities = [
        _capacity(classifier.odds(block) + score)
        for block, score in zip(blocks, markup_scores)
    ]
    edges = (
        (
            i,
            j,
            _capacity(
                weight
                if markup_scores[i] == markup_scores[j]
                else weight * _ACROSS_BORDER
            ),
        )
        for i, j, weight in _smoothness_edges(blocks)
    )
    labels = min_cut_labels(terminal_capacities, edges)
    return "\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _extract_features(block: Block) -> tuple[float, ...]:
    return (
        1.0,
        round(2 * math.log2(len(block.text))) / 2,
        round(block.link_share, 1),
        float(block.text[-1] in '.!?…。"”'),
        float(block.element.tag in ("p", "blockquote", "pre")),
        float(block.element.tag in HEADING_TAGS),
    )


def _markup_log_odds(blocks: Sequence[Block]) -> list[float]:
    """Score each block's role relative to the strongest role that exceeds ``_MIN_CONTENT_SHARE``."""
    roles = _resolve_roles(blocks)
    length_by_role = Counter()
    for block, role in zip(blocks, roles):
        length_by_role[role] += _non_link_length(block)
    threshold = _MIN_CONTENT_SHARE * (
        length_by_role.total() - length_by_role[MarkupRole.FURNITURE]
    )
    content_role = next(
        (
            role
            for role in (MarkupRole.ARTICLE, MarkupRole.MAIN)
            if length_by_role[role] > threshold
        ),
        MarkupRole.NONE,
    )
    return [
        (
            _OUTSIDE_CONTENT_LOG_ODDS
            if MarkupRole.NONE <= role < content_role
            else _ROLE_LOG_ODDS[role]
        )
        for role in roles
    ]


def _resolve_roles(blocks: Sequence[Block]) -> list[MarkupRole]:
    """Reclassify content nested in boilerplate, such as a sidebar teaser, as boilerplate.

    Boilerplate elements that wrap all of a page's content, such as a page-wide form, are ignored.
    """
    content_blocks = [block for block in blocks if block.element.mark > MarkupRole.NONE]
    wrapper_depth = min(
        (block.element.furniture for block in content_blocks), default=0
    )
    unlabeled_blocks = (
        block for block in blocks if block.element.mark is MarkupRole.NONE
    )
    if sum(map(_non_link_length, unlabeled_blocks)) > sum(
        map(_non_link_length, content_blocks)
    ):
        wrapper_depth = 0
    return [
        MarkupRole.FURNITURE if b.element.furniture > wrapper_depth else b.element.mark
        for b in blocks
    ]


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Link each block to its predecessor, weighted by tree proximity, and its previous sibling."""
    last_child_index: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            yield index - 1, index, _ADJACENCY / max(1, distance - 1) ** 2
        if block.element.parent in last_child_index:
            yield last_child_index[block.element.parent], index, _SIBLING
        last_child_index[block.element.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _capacity(log_odds: float) -> int:
    return round(log_odds * _CAPACITY_SCALE)


def _fit_classifier(
    features: np.ndarray, content_counts: np.ndarray, total_counts: np.ndarray
) -> BlockClassifier:
    """Maximize the regularized likelihood, using a Hessian bound so steps cannot overshoot."""
    weights = prior = np.array(BlockClassifier().weights)
    hessian_bound = features.T * total_counts / 4 @ features + _PRIOR_STRENGTH * np.eye(
        len(prior)
    )
    for _ in range(_FIT_ITERATIONS):
        expected_counts = total_counts / (1 + np.exp(-features @ weights))
        gradient = features.T @ (content_counts - expected_counts) - _PRIOR_STRENGTH * (
            weights - prior
        )
        weights = weights + np.linalg.solve(hessian_bound, gradient)
    return BlockClassifier(tuple(weights.tolist()))
