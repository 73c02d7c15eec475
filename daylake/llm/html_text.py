"""Extract the main text of web pages using text-to-tag ratios.

The standard library's streaming parser splits a page into lines at block boundaries. Each line's
ratio is its non-link character count divided by its tag count. The ratios are smoothed with a
Gaussian kernel and thresholded into two clusters (based on Weninger et al., "CETR: Content
Extraction via Tag Ratios", 2010). Consecutive lines in the upper cluster form content regions. The
highest-scoring region is then aligned with its enclosing element, which keeps short leading and
trailing paragraphs and excludes text-heavy adjacent elements.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.html_lines import Element, Line, parse_lines

SIGMA = 1.0

# Score boosts for text inside an article element and text directly below the headline. The headline
# boost decays with distance in characters, which separates an article from the comments after it.
_ARTICLE_WEIGHT = 3
_HEADLINE_WEIGHT = 10
_MAX_HEADLINE_DISTANCE = 150


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = SIGMA
) -> DataFrame:
    """Add ``text`` and ``n_chars`` columns, replacing any input columns with those names.

    The text consists of the article's blocks in document order, separated by blank lines, with
    character references decoded and whitespace collapsed. It is empty if the page is null, empty or
    has no article. Each page is parsed independently and in full, even if very long or malformed.
    No shuffle is required.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sources = (page.as_py() or b"" for page in batch.cast(pa.large_binary()))
            texts = (
                main_text(source.decode(errors="replace"), sigma) for source in sources
            )
            yield pa.array(texts, pa.string())

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in downstream filters.
    with_text = pages.withColumn(
        "text", extract_text_udf.asNondeterministic()(html_col)
    )
    return with_text.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the main text from a single page."""
    lines = parse_lines(html)
    ratios = np.log1p([line.prose_chars / max(line.n_tags, 1) for line in lines])
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma)
    # Smoothing should boost short lines between long ones without penalising isolated paragraphs.
    is_content = np.maximum(smoothed, ratios) >= min(
        two_means_threshold(smoothed), ratios.max()
    )
    return "\n\n".join(
        line.text for line in _find_main_region(lines, is_content.tolist())
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian filter with a radius of three ``sigma``, renormalised at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the smallest value in the upper cluster of the minimum-variance two-way split."""
    sorted_values = np.sort(values)
    if sorted_values[-1] - sorted_values[0] < 1e-9:
        return sorted_values[0]
    n_lower = np.arange(1, len(sorted_values))
    centred_cumsum = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        np.argmax(centred_cumsum**2 / (n_lower * (len(sorted_values) - n_lower))) + 1
    ]


def _find_main_region(lines: list[Line], is_content: list[bool]) -> list[Line]:
    anchor = _find_anchor_line(lines, is_content)
    if article := anchor.block.article:
        region = [line for line in lines if line.block.article is article]
    else:
        candidates = [
            i
            for i, line in enumerate(lines)
            if _is_boundary_candidate(line, is_content[i], anchor)
        ]
        start = _expand_region(lines, is_content, candidates[0], -1, anchor.container)
        region = lines[
            start : _expand_region(
                lines, is_content, candidates[-1], 1, anchor.container
            )
            + 1
        ]
    return [line for line in region if not _is_inline_boilerplate(line, anchor)]


def _find_anchor_line(lines: list[Line], is_content: list[bool]) -> Line:
    """Return the first prose line of the series with the highest weighted content length."""
    scores, weights, first_lines = Counter(), {}, {}
    headline_distance = math.inf
    for line, is_content_line in zip(lines, is_content):
        if line.prose_chars:
            if line.series not in first_lines:
                headline_boost = _HEADLINE_WEIGHT * math.exp(
                    -headline_distance / _MAX_HEADLINE_DISTANCE
                )
                weights[line.series] = (1 + headline_boost) * (
                    _ARTICLE_WEIGHT if line.block.article else 1
                )
                first_lines[line.series] = line
            scores[line.series] += (
                is_content_line * line.prose_chars * weights[line.series]
            )
        headline_distance = (
            0 if line.is_headline else headline_distance + line.prose_chars
        )
    return first_lines[max(scores, key=scores.get)]


def _is_boundary_candidate(line: Line, is_content: bool, anchor: Line) -> bool:
    """Return whether the line can start or end an article that has no explicit article markup."""
    if line.container is not anchor.container or not line.prose_chars:
        return False
    if line.wrapper:
        return line.series == anchor.series
    return line.is_running_text or is_content or not anchor.is_running_text


def _is_inline_boilerplate(line: Line, anchor: Line) -> bool:
    """Return whether the line is boilerplate, link-heavy or a callout styled unlike the anchor."""
    is_callout = line.wrapper and line.wrapper.classes and not line.is_running_text
    return bool(
        line.is_furniture
        or line.is_links
        or is_callout
        and line.series[1] != anchor.series[1]
    )


def _expand_region(
    lines: list[Line],
    is_content: list[bool],
    boundary: int,
    step: int,
    container: Element,
) -> int:
    """Extend a region boundary to include the headline and other sections of a split article."""
    index, is_contiguous = boundary + step, True
    while (
        container.parent
        and 0 <= index < len(lines)
        and not (step < 0 and lines[boundary].is_headline)
    ):
        line = lines[index]
        if line.is_furniture or line.is_links:
            is_contiguous = False
        elif (
            line.is_headline
            and step < 0
            and (is_contiguous or container.parent.holds(index))
        ):
            boundary = index
        elif (
            line.series == (container.parent, None)
            and line.is_running_text
            and is_contiguous
        ):
            boundary = index if is_content[index] else boundary
        elif line.container.is_twin_of(container) and (
            is_content[index] or line.is_running_text
        ):
            boundary = (
                index
                if container.is_named or is_contiguous and not container.has_headline
                else boundary
            )
        else:
            is_contiguous = False
        index += step
    return boundary
