"""Extract the main text of web pages using the line-block distribution (text density).

With the markup stripped, a page is a sequence of lines, with blank lines at the boundaries of layout
containers. A *line block* is a sliding window of lines, and its length is their total character count.
Block length reaches a threshold where the content begins (the *surge* point) and drops to zero where
it ends (the *dive* point). The text between the two is kept.
"""

from collections import Counter
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tidebook.llm.batches import Fields, make_text_udf
from tidebook.llm.documents import read_corpus_table, flatten_struct
from tidebook.llm.markup import Element, Line, extract_visible_lines
from tidebook.validation import require_positive

BLOCK_LINES = 3
DENSITY_THRESHOLD_CHARS = 120

_BLANK_LINES_PER_BOUNDARY = 2
_MENU_LINK_SHARE = 0.7
_HINT_BOOST = 3
_HEADING_TAGS = "h1", "h2", "h3", "h4", "h5", "h6"


class TextRegion(NamedTuple):
    """A range of lines from ``start`` (inclusive) to ``dive`` (exclusive).

    ``surge`` is the first line in a block that meets the density threshold, if any. ``peak`` is the maximum block length.
    """

    start: int
    surge: int | None
    dive: int
    peak: int


def extract_main_text(
    pages: DataFrame,
    block_lines: int = BLOCK_LINES,
    surge_chars: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Extract the article from each page's ``html`` as ``text``, one HTML block per line, and add ``n_chars``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. A page that is null, empty or only boilerplate produces an empty text. Malformed markup is
    parsed much as a browser would, long pages are not truncated, and the first region wins a tied score.
    Rows are processed independently, so duplicate pages get identical texts and empty input returns no rows.
    Other columns, null or not, pass through unless an output column replaces them.
    """
    require_positive(block_lines=block_lines, surge_chars=surge_chars)
    extract_udf = make_text_udf(
        partial(_extract_batch, block_lines, surge_chars), "text string, n_chars long"
    )
    return flatten_struct(
        pages, extract_udf(make_valid_utf8(col("html").cast("string")))
    )


def _extract_batch(block_lines: int, surge_chars: int, pages: pa.Array) -> Fields:
    texts = [
        extract_page_text(page or "", block_lines, surge_chars)
        for page in pages.to_pylist()
    ]
    return {"text": texts, "n_chars": [len(text) for text in texts]}


def extract_page_text(
    html: str,
    block_lines: int = BLOCK_LINES,
    surge_chars: int = DENSITY_THRESHOLD_CHARS,
) -> str:
    """Return the text from the first surge point to the last dive point in the highest-scoring container.

    The text starts earlier if a headline precedes that surge point. An article element multiplies the score of
    its text by a fixed factor and, if selected, is treated as one container with the siblings that continue it.
    """
    lines = _drop_menu_lines(extract_visible_lines(html))
    if not lines:
        return ""
    regions = _find_text_regions(lines, block_lines, surge_chars)
    best_region = _select_best_region(lines, regions)
    story_elements = _find_story_elements(
        lines, _find_article_element(lines[best_region.start : best_region.dive])
    )
    headline_index = _find_headline(lines, best_region, story_elements)
    container = _find_enclosing_container(
        lines[best_region.start : best_region.dive],
        None if headline_index is None or story_elements else lines[headline_index],
    )
    in_container = [
        (
            line.block.article in story_elements
            if story_elements
            else container.holds(line.block)
        )
        for line in lines
    ]

    content_regions = [
        region
        for region in regions
        if region == best_region
        or region.surge is not None
        and any(in_container[region.start : region.dive])
    ]
    start = next(
        index
        for index in (
            headline_index,
            content_regions[0].surge,
            content_regions[0].start,
        )
        if index is not None
    )
    if story_elements and content_regions[0].surge is not None:
        start = min(start, content_regions[0].surge)
    return "\n".join(
        lines[i].text
        for i in range(start, content_regions[-1].dive)
        if i == headline_index or in_container[i]
    )


def _drop_menu_lines(lines: list[Line]) -> list[Line]:
    """Drop runs of link-dense lines with multiple links. A single link is kept, as it may be a paragraph."""
    filtered_lines = []
    for is_link_dense, run in groupby(
        lines, lambda line: _is_link_line(line) and line.block.tag != "h1"
    ):
        run = list(run)
        if not is_link_dense or sum(line.n_links for line in run) == 1:
            filtered_lines += run
    return filtered_lines


def _is_link_line(line: Line) -> bool:
    return line.n_links > 0 and line.link_chars >= _MENU_LINK_SHARE * sum(
        map(str.isalnum, line.text)
    )


def _count_container_boundaries(first_line: Line, second_line: Line, limit: int) -> int:
    """Count the layout containers that open or close between two lines, up to ``limit``."""
    n_boundaries = 0
    for container, other_block in (
        (first_line.block.box, second_line.block),
        (second_line.block.box, first_line.block),
    ):
        while n_boundaries < limit and not container.holds(other_block):
            container = container.box
            n_boundaries = n_boundaries + 1
    return n_boundaries


def _find_text_regions(
    lines: list[Line], block_lines: int, surge_chars: int
) -> list[TextRegion]:
    blank_counts = [
        _BLANK_LINES_PER_BOUNDARY * _count_container_boundaries(*pair, block_lines)
        for pair in pairwise(lines)
    ]
    line_positions = np.cumsum([0, *blank_counts]) + np.arange(len(lines))
    line_lengths = np.zeros(line_positions[-1] + 2)
    line_lengths[line_positions] = [len(line.text) for line in lines]
    block_lengths = np.convolve(line_lengths, np.ones(block_lines))[block_lines - 1 :]

    ends = np.unique(
        line_positions.searchsorted(np.flatnonzero(block_lengths == 0))
    ).tolist()
    dense_indices = np.append(
        line_positions.searchsorted(np.flatnonzero(block_lengths >= surge_chars)),
        len(lines),
    )
    starts = [0, *ends[:-1]]
    dense_starts = dense_indices[dense_indices.searchsorted(starts)].tolist()
    peaks = (
        np.maximum.reduceat(block_lengths, line_positions[starts]).astype(int).tolist()
    )
    return [
        TextRegion(start, dense_start if dense_start < end else None, end, peak)
        for start, dense_start, end, peak in zip(starts, dense_starts, ends, peaks)
    ]


def _find_headline(
    lines: list[Line], region: TextRegion, story_elements: set[Element]
) -> int | None:
    """Return the index of the region's first ``h1``, or else the nearest preceding one that is not a logo or teaser."""

    def is_headline_candidate(line: Line) -> bool:
        return line.block.article in story_elements or not (
            line.n_links or line.block.article
        )

    preceding_indices = [
        i for i in reversed(range(region.start)) if is_headline_candidate(lines[i])
    ]
    return next(
        (
            i
            for i in [*range(region.start, region.dive), *preceding_indices]
            if lines[i].block.tag == "h1"
        ),
        None,
    )


def _select_best_region(lines: list[Line], regions: list[TextRegion]) -> TextRegion:
    """Return the top-scoring region of the top-scoring group. Dense regions in the same container form one group."""
    scores = {region: _score_region(lines, region) for region in regions}
    groups = {
        region: (
            region
            if region.surge is None
            else _find_enclosing_container(lines[region.start : region.dive], None)
        )
        for region in regions
    }
    group_scores = Counter()
    for region, group in groups.items():
        group_scores[group] += scores[region]
    return max(
        regions, key=lambda region: (group_scores[groups[region]], scores[region])
    )


def _score_region(lines: list[Line], region: TextRegion) -> int:
    """Score a region by its non-link character count, capped at its peak block length if it has no surge point.

    An article element and a headline each multiply the score by ``_HINT_BOOST``.
    """
    region_lines = lines[region.start : region.dive]
    in_article = _find_article_element(region_lines) is not None
    has_headline = any(line.block.tag == "h1" for line in region_lines)
    n_chars = sum(map(_count_non_link_chars, region_lines))
    if region.surge is None:
        n_chars = min(n_chars, region.peak)
    return n_chars * _HINT_BOOST ** (in_article + has_headline)


def _count_non_link_chars(line: Line) -> int:
    return len(line.text) - line.link_chars if any(map(str.isalnum, line.text)) else 0


def _find_article_element(region_lines: list[Line]) -> Element | None:
    """Return the article element that contains at least half of the region's non-link text, if any."""
    char_counts = Counter()
    for line in region_lines:
        char_counts[line.block.article] += _count_non_link_chars(line)
    article, n_chars = char_counts.most_common(1)[0]
    return article if 2 * n_chars >= char_counts.total() else None


def _find_story_elements(lines: list[Line], article: Element | None) -> set[Element]:
    """Return the article element and the sibling articles that belong to the same story.

    A heading at or above the current story's heading level starts a new story, and a linked heading marks a teaser.
    """
    if not article:
        return set()
    stories, story_level = [], 0
    sibling_lines = (
        line
        for line in lines
        if line.block.article and line.block.article.parent is article.parent
    )
    for element, element_lines in groupby(
        sibling_lines, lambda line: line.block.article
    ):
        headings = [line for line in element_lines if line.block.tag in _HEADING_TAGS]
        if element is not article and headings and _is_link_line(headings[0]):
            continue
        heading_level = min(
            (_HEADING_TAGS.index(line.block.tag) for line in headings),
            default=len(_HEADING_TAGS),
        )
        if not stories or headings and heading_level <= story_level:
            stories.append(set())
            story_level = heading_level
        stories[-1].add(element)
    return next(story for story in stories if article in story)


def _find_enclosing_container(
    region_lines: list[Line], headline: Line | None
) -> Element:
    """Return the smallest container that holds most of the region's text and its headline.

    Containers around a single paragraph are skipped, as some sites wrap every paragraph in one.
    """
    longest_block = max(region_lines, key=lambda line: len(line.text)).block
    start = region_lines[0].block.start
    end = region_lines[-1].block.end
    container = longest_block.box
    while 2 * (min(container.end, end) - max(container.start, start)) < end - start:
        container = container.box
    ancestor = container
    while ancestor.parent and (
        longest_block.holds(ancestor) or headline and not ancestor.holds(headline.block)
    ):
        ancestor = ancestor.box
    return ancestor if ancestor.parent else container


def run_main_text(
    spark: SparkSession,
    data_dir: str,
    block_lines: int = BLOCK_LINES,
    surge_chars: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Extract the article from every web page."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), block_lines, surge_chars
    )
    return pages.select("page_id", "url", "text", "n_chars")
