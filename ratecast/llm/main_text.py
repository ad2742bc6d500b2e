"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier scores each block's log-odds of being content, which sets its edge capacity to the
source or the sink. Blocks that are consecutive or close in the element tree are connected by edges.
The minimum cut therefore keeps short lines inside the article and drops long ones surrounded by boilerplate.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.frames import make_arrow_udf, valid_utf8_text
from ratecast.llm.html_blocks import Block, Element, parse_page
from ratecast.llm.min_cut import min_cut_labels
from ratecast.session import map_batches


class BlockFeatures(NamedTuple):
    """A block's feature values, or the corresponding classifier weights. The last three are markup features."""

    constant: float
    log_words: float
    ends_sentence: float
    is_title: float
    link_share: float
    in_densest_part: float
    marked_content: float
    marked_furniture: float
    outside_marked_content: float


_N_SHAPE_FEATURES = BlockFeatures._fields.index("marked_content")

PRIOR_WEIGHTS = BlockFeatures(
    constant=-3.6,
    log_words=0.7,
    ends_sentence=0.5,
    is_title=3.5,
    link_share=-9.0,
    in_densest_part=3.8,
    marked_content=2.5,
    marked_furniture=-20.0,
    outside_marked_content=-3.0,
)

# Penalties for giving different labels to consecutive blocks and to siblings. The latter decays with tree distance.
_ADJACENCY, _PROXIMITY = 0.2, 1.0
_MAX_TREE_DISTANCE = 8

# Length is uninformative beyond this cap: a long notice or comment has as many words as a paragraph.
_WORD_COUNT_CAP = 40
_MIN_ARTICLE_CHARS = 200

_CAPACITY_PER_LOG_ODDS = 100
_TEXT_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())


def fit_weights(
    pages: DataFrame, sample_pages: int = 2000, prior_strength: float = 0.5
) -> BlockFeatures:
    """Train the classifier with weak supervision on a pseudo-random sample of about ``sample_pages`` pages.

    Labels come from pages whose markup identifies both content and boilerplate. Logistic regression on
    their blocks generalizes to pages without such markup. The weights are regularized towards
    ``PRIOR_WEIGHTS``, which are returned unchanged if no sampled page provides labels.
    """

    def extract_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for html in (html for batch in batches for html in batch["html"].to_pylist()):
            labelled = [
                row
                for row in _extract_block_features(*parse_page(html))
                if row.marked_content or row.marked_furniture
            ]
            if len({row.marked_content for row in labelled}) == 2:
                # Round to bound the number of distinct examples regardless of page length.
                yield pa.record_batch(
                    {"example": list(np.round(np.array(labelled, float), 1))}
                )

    sample_modulus = max(math.ceil(pages.count() / sample_pages), 1)
    html_df = pages.select(valid_utf8_text("html").alias("html"))
    sample_df = html_df.filter(F.xxhash64("html") % sample_modulus == 0).distinct()
    example_counts = sorted(
        map_batches(sample_df, extract_examples, "example array<double>")
        .groupBy("example")
        .count()
        .collect()
    )
    if not example_counts:
        return PRIOR_WEIGHTS
    examples, counts = map(np.array, zip(*example_counts))
    shape_features = examples[:, :_N_SHAPE_FEATURES]
    is_content = examples[:, _N_SHAPE_FEATURES]
    prior = np.array(PRIOR_WEIGHTS[:_N_SHAPE_FEATURES])
    fitted_weights = _fit_logistic_regression(
        shape_features, is_content, counts / counts.sum(), prior, prior_strength
    )
    return BlockFeatures(*fitted_weights.tolist(), *PRIOR_WEIGHTS[_N_SHAPE_FEATURES:])


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = PRIOR_WEIGHTS
) -> DataFrame:
    """Add or replace a ``text`` column with the main text extracted from ``html``.

    Each page is processed independently and in full, so there is no shuffle and duplicate rows get the same text.
    The text is an empty string, never null, if the HTML is null or has no content.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), weights) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn(
        "text", make_arrow_udf(extract_batch, "string")(valid_utf8_text("html"))
    )


def extract_page_text(html: str, weights: BlockFeatures = PRIOR_WEIGHTS) -> str:
    """Return the text of a page's content blocks in document order, separated by blank lines."""
    blocks, elements = parse_page(html)
    log_odds = (
        math.sumprod(features, weights)
        for features in _extract_block_features(blocks, elements)
    )
    labels = min_cut_labels(
        [round(_CAPACITY_PER_LOG_ODDS * value) for value in log_odds],
        [
            (a, b, round(_CAPACITY_PER_LOG_ODDS * cost))
            for a, b, cost in _build_block_edges(blocks)
        ],
    )
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    prior_strength: float,
) -> np.ndarray:
    """Fit logistic regression with Newton steps, using a fixed upper bound on the Hessian to prevent overshooting."""
    hessian_bound = (
        features.T * sample_weights @ features / 4 + prior_strength * np.eye(len(prior))
    )
    weights, step = prior, np.inf
    while np.max(np.abs(step)) > 1e-6:
        residuals = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        step = np.linalg.solve(
            hessian_bound,
            features.T @ (sample_weights * residuals)
            + prior_strength * (weights - prior),
        )
        weights = weights - step
    return weights


def _extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> Iterator[BlockFeatures]:
    regions = _label_regions(blocks, elements)
    container = _find_main_container(
        [block for block in blocks if regions[block.element] != "furniture"], regions
    )
    main_subtree = _collect_subtree(container, elements)
    article_subtree = _collect_subtree(_find_enclosing_article(container), elements)
    for block in blocks:
        region = regions[block.element]
        is_title = block.element.tag == "h1"
        yield BlockFeatures(
            constant=1,
            log_words=math.log(min(block.text.count(" ") + 1, _WORD_COUNT_CAP)),
            ends_sentence=block.text[-1] in '.!?:"”。',
            is_title=is_title,
            link_share=block.link_share,
            in_densest_part=block.element in main_subtree,
            marked_content=region == "content" and block.element in article_subtree,
            marked_furniture=region == "furniture",
            outside_marked_content=bool(article_subtree)
            and block.element not in article_subtree
            and not (is_title and region),
        )


def _label_regions(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, str | None]:
    """Label each element's region from the markup as ``"content"``, ``"furniture"`` (boilerplate) or ``None``."""
    prose_chars: dict[Element, float] = defaultdict(float)
    title_or_main_ancestors = {
        block.element for block in blocks if block.element.tag == "h1"
    }
    for block in blocks:
        prose_chars[block.element] += _prose_chars(block)
    for element in reversed(elements[1:]):
        prose_chars[element.parent] += prose_chars[element]
        if element in title_or_main_ancestors or element.tag == "main":
            title_or_main_ancestors.add(element.parent)

    regions: dict[Element, str | None] = {elements[0]: None}
    for element in elements[1:]:
        inherited_region = regions[element.parent]
        is_boilerplate = element.called_furniture
        # Some sites wrap the article in a form, or name its wrapper after a menu or its comments.
        if (
            is_boilerplate
            and (element in title_or_main_ancestors or element.tag == "form")
            and prose_chars[element] > _MIN_ARTICLE_CHARS
        ):
            is_boilerplate = prose_chars[element] < prose_chars[elements[0]] * (
                0.3 if element.tag == "article" else 0.7
            )
        # An article's header is boilerplate, except for the title.
        if (
            element.tag == "h1"
            and element.depth > 1
            and regions[element.parent.parent] == "content"
        ):
            inherited_region = (
                "content"
                if element.parent.tag in ("header", "div")
                else inherited_region
            )
        is_boilerplate = is_boilerplate or inherited_region == "furniture"
        regions[element] = (
            "furniture"
            if is_boilerplate
            else "content" if element.called_content else inherited_region
        )
    return regions


def _find_main_container(
    blocks: list[Block], regions: dict[Element, str | None]
) -> Element | None:
    """Return the element with the most prose in its own paragraphs, boosting those with a title or content markup."""
    scores: dict[Element, float] = defaultdict(float)
    title_containers = set()
    for block in blocks:
        container = block.element
        while (
            container.tag in _TEXT_TAGS
            and block.element.depth - container.depth < _MAX_TREE_DISTANCE
        ):
            container = container.parent.container
        scores[container] += _prose_chars(block)
        if container.parent:
            scores[container.parent.container] += _prose_chars(block) / 2
        if block.element.tag == "h1":
            title_containers.add(container)

    def boosted_score(element: Element) -> float:
        return (
            scores[element]
            * (3 if element in title_containers else 1)
            * (8 if regions[element] == "content" else 1)
        )

    return max(scores, key=boosted_score, default=None)


def _find_enclosing_article(node: Element | None) -> Element | None:
    """Return the nearest enclosing ``article``, falling back to the nearest enclosing element marked as content."""
    content_ancestors = []
    while node:
        content_ancestors += [node] * node.called_content
        node = node.parent
    return min(
        content_ancestors, key=lambda element: element.tag != "article", default=None
    )


def _collect_subtree(root: Element | None, elements: list[Element]) -> set[Element]:
    subtree = {root} if root else set()
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _prose_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges linking each block to the previous block and, if not adjacent, to its previous sibling."""
    last_child_idx: dict[Element | None, int] = {}
    for idx, block in enumerate(blocks):
        if idx:
            distance = _tree_distance(blocks[idx - 1].element, block.element)
            yield idx - 1, idx, _ADJACENCY + _PROXIMITY / max(distance - 1, 1) ** 2
        if (sibling_idx := last_child_idx.get(block.element.parent, idx)) < idx - 1:
            yield sibling_idx, idx, _PROXIMITY / 2
        last_child_idx[block.element.parent] = idx


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
        distance += 1
    return distance
