"""Extract a page's main text using its line-block distribution.

The page is reduced to lines of text, with blank lines inserted between page areas. Summing line
lengths over a sliding window gives a text density curve that rises sharply at the start of body
text and drops to zero after it. Each rise and drop delimits a region. The region with the most
text, together with the regions that continue it, is taken as the article.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, permutations
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.batches import sanitize_text, with_arrow_columns
from vitrine.llm.html_lines import Element, Line, lines_of

# Lines above this link density are treated as navigation and count as blank.
_MAX_LINK_SHARE = 2 / 3
# Score multipliers for a region that is marked as the article or starts with the title.
_ARTICLE_FACTOR, _TITLE_FACTOR = 8, 4
# Maximum number of lines, such as author and date, between the title and the body text.
_MAX_BYLINES = 2


@dataclass(frozen=True)
class _TextRegion:
    """The lines between a rise in text density and its next drop, and the preceding link count."""

    lines: list[Line]
    peak: int
    links_before: int

    @property
    def area(self) -> Element:
        return self.lines[0].area

    @cached_property
    def size(self) -> int:
        return sum(map(_length, self.lines))

    @property
    def home(self) -> Element | tuple:
        """Grouping key shared by regions in the same area or in named areas of the same kind."""
        return (
            self.area.kind
            if self.area.names or self.area.tag == "section"
            else self.area
        )

    def nests_with(self, main: Self) -> bool:
        """Return whether either area directly contains the other and is not the whole page."""
        return any(
            inner.outer_area is outer
            and outer.tag not in ("", "body")
            and inner.tag != "article"
            for inner, outer in permutations([self.area, main.area])
        )


def extract_main_text(pages: DataFrame, window: int = 3, surge: int = 80) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by newlines. Body text starts where ``window`` lines contain at least ``surge`` characters. The
    threshold is lower for a region with the title, or if no region reaches it. Ties go to the first
    region. Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed
    as a browser would, and duplicate rows get the same text. Empty input produces empty output.
    No shuffle is needed.
    """

    def extract_chunk(chunk: pa.Array) -> list[list[str]]:
        return [[main_text(html, window, surge) for html in chunk.to_pylist()]]

    return with_arrow_columns(
        pages, "text string", extract_chunk, sanitize_text("html")
    )


def main_text(html: str, window: int, surge: int) -> str:
    lines = lines_of(html)
    regions = list(_iter_text_regions(_pad_with_blanks(lines, window), window))
    if not regions:
        return ""
    titles = _map_lines_to_titles(lines)

    def has_title(region: _TextRegion) -> bool:
        return any(line in titles for line in region.lines)

    def get_weight(region: _TextRegion) -> int:
        return _ARTICLE_FACTOR**region.area.is_article * _TITLE_FACTOR ** has_title(
            region
        )

    def is_part_of_main(region: _TextRegion) -> bool:
        is_major = region.peak >= surge and (
            has_title(region) or 2 * region.size >= main.size
        )
        return region.nests_with(main) and (is_major or region.area.tag == "section")

    def is_valid_boundary(region: _TextRegion) -> bool:
        """Reject short text beyond navigation links as a footer, unless in the same article."""
        in_article = region.area is main.area and main.area.tag == "article"
        return (
            in_article
            or region.peak >= surge
            or region.links_before == main.links_before
        )

    threshold = min(surge, max(region.peak for region in regions))
    candidates = [x for x in regions if x.peak * get_weight(x) >= threshold]
    main = max(candidates, key=lambda x: get_weight(x) * x.size)
    area_keys = {main.home, *(x.home for x in regions if is_part_of_main(x))}
    boundaries = [
        i for i, x in enumerate(regions) if x.home in area_keys and is_valid_boundary(x)
    ]
    in_range = regions[boundaries[0] : boundaries[-1] + 1]
    main_lines = [
        line
        for x in in_range
        if x.peak >= surge or x.home in area_keys
        for line in x.lines
    ]
    if (title := titles.get(main_lines[0])) and title is not main_lines[0]:
        main_lines.insert(0, title)
    return "\n".join(line.text for line in main_lines)


def _length(line: Line | None) -> int:
    if line is None or (
        line.linked > _MAX_LINK_SHARE * len(line.text) and not _is_title(line)
    ):
        return 0
    return len(line.text)


def _is_title(line: Line) -> bool:
    return line.element.tag == "h1"


def _pad_with_blanks(lines: list[Line], window: int) -> list[Line | None]:
    """Insert ``window`` blank lines around each area.

    Consecutive single-line areas of the same kind are treated as paragraphs of one area.
    """
    line_counts = Counter(line.area for line in lines)
    padded_lines = []
    previous_key = None
    for line in lines:
        area = line.area
        area_key = (
            area.kind if line_counts[area] == 1 and line.element is area else area
        )
        if area_key != previous_key:
            padded_lines += [None] * window
        padded_lines.append(line)
        previous_key = area_key
    return padded_lines + [None] * window


def _iter_text_regions(
    padded_lines: list[Line | None], window: int
) -> Iterator[_TextRegion]:
    prefix_sums = list(accumulate(map(_length, padded_lines), initial=0))
    peak, lines, n_links = 0, [], 0
    for line, start_sum, end_sum in zip(
        padded_lines, prefix_sums, prefix_sums[window:]
    ):
        if (block_length := end_sum - start_sum) and (lines or _length(line)):
            peak = max(peak, block_length)
            lines.append(line)
            continue
        if lines:
            yield _TextRegion(lines, peak, n_links)
        peak = 0
        lines = []
        n_links = n_links + (line is not None)


def _map_lines_to_titles(lines: list[Line]) -> dict[Line, Line]:
    """Map each title line and the few lines that follow it to that title."""
    return {
        line: title
        for index, title in enumerate(lines)
        if _is_title(title)
        for line in lines[index : index + _MAX_BYLINES + 2]
    }
