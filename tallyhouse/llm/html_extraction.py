"""Extract the main text of web pages using tag-path ratios.

An article's blocks share a few tag paths, and those paths contain long, heavily punctuated text
(Wu, Li, Hu and Wu, "Web news extraction via path ratios", CIKM 2013). For each page:

1. Aggregate text length and punctuation count per path, as totals and as per-block averages.
2. Smooth each metric over the path tree, so that headings, lists and quotations next to an
   article's paragraphs inherit some of their weight.
3. Combine the four metrics into one score, and keep the paths that score close to the maximum.

An ad or a user comment can outscore a short article, so paths that the markup identifies as
boilerplate get zero weight, and paths outside an explicitly marked article are down-weighted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.tag_paths import HEADING_TAGS, TextBlock, Path, names, parse_blocks
from tallyhouse.llm.tasks import map_values

RELATIVE_SCORE_THRESHOLD = 0.3

# Decay factors applied to a metric for each step down and up the path tree.
DOWNWARD, UPWARD = 0.85, 0.15

OUTSIDE_ARTICLE_WEIGHT = 0.01
MAX_LINK_DENSITY = 0.6

# Tags, and keywords in a class, id or role, that identify an article or the boilerplate around it.
ARTICLE_TAGS = names("article main")
BOILERPLATE_TAGS = names("aside footer menu nav")
FRAME_TAGS = names("form header")
BOILERPLATE_WORDS = names(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sharing sidebar social sponsor sponsored subscribe toolbar widget"""
)

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")


def _markup_weights(paths: Sequence[Path], text_lengths: Sequence[int]) -> list[float]:
    """Return each path's markup weight: 0 for boilerplate, low outside an article, otherwise 1."""
    # A form or "sidebar-layout" containing <h1> or <main> is an article wrapper, not boilerplate.
    wraps_article = [path.tag in ("h1", "main") for path in paths]
    for i in range(len(paths) - 1, 0, -1):
        wraps_article[paths[i].parent] |= (
            wraps_article[i] and paths[i].tag not in BOILERPLATE_TAGS
        )

    is_content, in_article = [True], [False]
    for path, is_wrapper in zip(paths[1:], wraps_article[1:]):
        parent_in_article = in_article[path.parent]
        is_banner = not parent_in_article and (
            path.tag == "header" or "header" in path.words
        )
        maybe_boilerplate = path.tag in FRAME_TAGS or not BOILERPLATE_WORDS.isdisjoint(
            path.words
        )
        is_boilerplate = (
            path.tag in BOILERPLATE_TAGS
            or is_banner
            or (maybe_boilerplate and not is_wrapper)
        )
        is_content.append(is_content[path.parent] and not is_boilerplate)
        in_article.append(parent_in_article or path.tag in ARTICLE_TAGS)

    outside_weight = (
        OUTSIDE_ARTICLE_WEIGHT
        if any(map(all, zip(is_content, in_article, text_lengths)))
        else 1.0
    )
    return [
        content * (1.0 if inside else outside_weight)
        for content, inside in zip(is_content, in_article)
    ]


def _smooth_metrics(paths: Sequence[Path], metrics: Sequence[float]) -> list[float]:
    """Propagate each path's metric through the tree from its parent, decaying at every step."""
    smoothed = list(metrics)
    for i in range(len(paths) - 1, 0, -1):
        parent = paths[i].parent
        smoothed[parent] = max(smoothed[parent], metrics[i], UPWARD * smoothed[i])
    for i in range(1, len(paths)):
        smoothed[i] = max(smoothed[i], DOWNWARD * smoothed[paths[i].parent])
    return smoothed


def score_paths(paths: Sequence[Path], blocks: Sequence[TextBlock]) -> list[float]:
    """Score each path as the geometric mean of its smoothed metrics times its markup weight."""
    block_counts, text_lengths, punctuation_counts, link_lengths = (
        [0] * len(paths) for _ in range(4)
    )
    for block in blocks:
        block_counts[block.path] += 1
        text_lengths[block.path] += len(block.text)
        punctuation_counts[block.path] += len(_PUNCTUATION.findall(block.text))
        link_lengths[block.path] += block.link_length

    weights = _markup_weights(paths, text_lengths)
    metrics = []
    for i, path in enumerate(paths):
        is_link_list = (
            link_lengths[i] > MAX_LINK_DENSITY * text_lengths[i]
            and path.tag not in HEADING_TAGS
        )
        if is_link_list or not block_counts[i]:
            weights[i] = 0.0
        text_score = weights[i] * (text_lengths[i] - link_lengths[i] + 1)
        punctuation_score = weights[i] * (punctuation_counts[i] + 1)
        n_blocks = max(block_counts[i], 1)
        metrics.append(
            (
                text_score,
                text_score / n_blocks,
                punctuation_score,
                punctuation_score / n_blocks,
            )
        )

    smoothed = [_smooth_metrics(paths, column) for column in zip(*metrics)]
    return [
        weight * math.prod(values) ** 0.25
        for weight, values in zip(weights, zip(*smoothed))
    ]


def extract_main_text(html: str, threshold: float = RELATIVE_SCORE_THRESHOLD) -> str:
    """Return the blocks whose path scores above `threshold` times the best score, one per line."""
    paths, blocks = parse_blocks(html)
    scores = score_paths(paths, blocks)
    cutoff = threshold * max(scores)
    return "\n".join(block.text for block in blocks if scores[block.path] > cutoff)


def extract_text(
    pages: DataFrame, threshold: float = RELATIVE_SCORE_THRESHOLD
) -> DataFrame:
    """Add the main content of `html` as `text`. Pages are processed independently, with no shuffle.

    Null, empty and boilerplate-only pages yield an empty string. Text without markup is a single
    block, a line break ends a block, and paths with equal scores are kept or dropped together.
    """
    text = map_values(
        pages.sparkSession,
        sanitize_text("html"),
        lambda batch: [
            extract_main_text(html, threshold) for html in batch.to_pylist()
        ],
        "string",
    )
    return pages.withColumn("text", text)
