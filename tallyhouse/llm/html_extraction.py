"""Extract a web page's main content using text-to-tag ratios (Weninger et al., "CETR", 2010).

Per-line ratios of characters to tags are Gaussian-smoothed, then clustered into content and
boilerplate. Ratios alone would drop short article lines and keep text-heavy ads, so the markup is
used in two ways: boilerplate and comment threads count as zero characters, and the content region
is expanded to the boundaries of its container element.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    struct_array,
    make_text_udf,
    utf8,
    with_fields,
)
from tallyhouse.llm.html_lines import HEADINGS, Element, Line, Page, parse_page

SMOOTHING_LINES = 1.5
# Score multipliers for dense text inside an article landmark and under the title.
_LANDMARK_WEIGHT = 4
_TITLE_WEIGHT = 4
_LINES_FROM_TITLE = 4
_SIGNATURE_CHARS = 60
_COMMENT_LINES = 6


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_LINES, html_column: str = "html"
) -> DataFrame:
    """Add or replace ``text`` and ``n_chars`` with each page's article text and its length.

    Character references are decoded, and blocks are joined in page order with single spaces. Null,
    empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed best-effort,
    and invalid UTF-8 bytes become U+FFFD. Pages are processed independently, without a shuffle.
    """
    if smoothing <= 0:
        raise ValueError("the Gaussian's deviation must be positive")

    def extract_chunk(chunk: pa.Array) -> pa.Array:
        texts = [
            main_text(html.decode(errors="replace"), smoothing)
            for html in chunk.to_pylist()
        ]
        return struct_array(text=texts, n_chars=[len(text) for text in texts])

    extract_udf = make_text_udf(extract_chunk, "text string, n_chars bigint")
    return with_fields(pages, extract_udf(utf8(html_column)))


def main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_page(html)
    if not page.lines:
        return ""
    chars, link_chars, tags = np.array(
        [(len(x.text), x.link_chars, x.tags) for x in page.lines]
    ).T
    is_eligible = ~_line_mask(
        page, [*_find_boilerplate(page, chars), *_find_comments(page)]
    )
    is_prose = is_eligible & (2 * link_chars <= chars)
    if not is_prose.any():
        return ""
    ratios = is_prose * (chars - link_chars) / np.maximum(tags, 1)
    smoothed = gaussian_smooth(ratios, smoothing)
    threshold = min(cluster_threshold(smoothed), smoothed[is_prose].max())
    is_dense = is_prose & (smoothed >= threshold)

    container = _find_main_container(page, is_dense * chars, is_eligible)
    is_content = _expand_article_region(
        page,
        container,
        is_dense & (ratios >= min(threshold, ratios[is_dense].max())),
        is_prose,
    )
    is_text_block = [
        line.block.tag == "p" or line.block.tag in HEADINGS for line in page.lines
    ]
    is_content &= is_prose | (is_eligible & is_text_block)
    return " ".join(page.lines[i].text for i in np.flatnonzero(is_content))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, using symmetric padding at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(
        np.pad(values, radius, mode="symmetric"), kernel / kernel.sum(), "valid"
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the lower centroid fixed at zero.

    Clustering the square roots keeps one very long paragraph from forming a cluster of its own.
    """
    upper_cluster = np.sqrt(values)
    while (upper_cluster < (threshold := upper_cluster.mean() / 2)).any():
        upper_cluster = upper_cluster[upper_cluster >= threshold]
    return threshold**2


def _line_mask(page: Page, elements: list[Element]) -> np.ndarray:
    """Return a boolean mask of the lines inside any of the elements."""
    depth_deltas = np.zeros(len(page.lines) + 1, int)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _find_boilerplate(page: Page, chars: np.ndarray) -> Iterator[Element]:
    """Yield elements marked up as boilerplate, unless they wrap the article (as a form can)."""
    chars_before = lengths_to_offsets(chars).tolist()
    titles_before = lengths_to_offsets(
        [line.block.tag == "h1" for line in page.lines]
    ).tolist()
    paragraphs_before = lengths_to_offsets(
        [line.block.tag == "p" for line in page.lines]
    ).tolist()
    main_and_ancestors = set()
    for element in reversed(page.elements):
        if element.tag == "main" or element in main_and_ancestors:
            main_and_ancestors.update((element, element.parent))

    for element in page.elements:
        if element.is_furniture and element not in main_and_ancestors:
            first, end = element.first, element.end
            wraps_article = (
                titles_before[end] > titles_before[first]
                and paragraphs_before[end] > paragraphs_before[first]
                and 2 * (chars_before[end] - chars_before[first]) > chars_before[-1]
            )
            if not wraps_article:
                yield element


def _similar_siblings(
    elements: Iterable[Element], key_func: Callable[[Element], Hashable]
) -> list[Element]:
    """Return elements that share a truthy key with a sibling of the same kind."""
    groups = defaultdict(list)
    for element in elements:
        if key := key_func(element):
            groups[element.kind, key].append(element)
    return [element for group in groups.values() if len(group) > 1 for element in group]


def _find_comments(page: Page) -> list[Element]:
    """Find unlabelled comments: similar sibling blocks with bylines or the same action link."""
    titles_before = lengths_to_offsets(
        [line.block.tag in ("h1", "h2") for line in page.lines]
    ).tolist()

    def has_byline(element: Element) -> bool:
        first_line = page.lines[element.first]
        is_label = (
            len(first_line.text) <= _SIGNATURE_CHARS
            and first_line.text[-1] not in ".?!"
        )
        if not is_label or element.end - element.first < 2:
            return False
        if element.tag == "li":
            return (
                first_line.link_chars > 0
                and page.lines[element.first + 1].block.tag != "li"
            )
        return first_line.block.tag not in (*HEADINGS, "li", "td", "th")

    def get_action_link(element: Element) -> str:
        return _trailing_action_link(page.lines[element.end - 1])

    # Comments follow an article, so a heading and some text must come before them.
    heading_indices = (
        i for i, line in enumerate(page.lines) if line.block.tag in HEADINGS
    )
    min_start = next(heading_indices, len(page.lines)) + 2
    candidates = [
        element
        for element in page.elements
        if (element.box is element or element.tag == "li")
        and min_start <= element.first < element.end <= element.first + _COMMENT_LINES
        and titles_before[element.end] == titles_before[element.first]
    ]
    return _similar_siblings(candidates, has_byline) + _similar_siblings(
        candidates, get_action_link
    )


def _find_sections(
    page: Page, groups: list[Element], dense_chars: np.ndarray
) -> set[Element]:
    """Find siblings that start with same-level subheadings, if no other sibling has dense text."""

    def get_subheading_tag(element: Element) -> str | None:
        first_line = page.lines[element.first]
        is_subheading = (
            first_line.block.tag in HEADINGS and first_line.block.tag != "h1"
        )
        return (
            first_line.block.tag
            if is_subheading and not first_line.link_chars
            else None
        )

    sections = set(
        _similar_siblings(
            (e for e in groups if e.tag in ("div", "section")), get_subheading_tag
        )
    )
    mixed_parents = {
        e.parent
        for e in groups
        if e not in sections and dense_chars[e.first : e.end].any()
    }
    return {e for e in sections if e.parent not in mixed_parents and e.parent.parent}


def _find_main_container(
    page: Page, dense_chars: np.ndarray, is_eligible: np.ndarray
) -> Element:
    """Return the element that contains the main region of text-dense lines."""
    groups = [
        e
        for e in page.elements
        if (e.box is e or e.tag == "td") and e.end - e.first > 1
    ]
    candidates = set(groups) - _find_sections(page, groups, dense_chars)
    containers = {}
    for element in page.elements:
        is_container = (
            element in candidates or element.landmark is element or not element.parent
        )
        containers[element] = element if is_container else containers[element.parent]

    char_counts = Counter()
    for i in np.flatnonzero(dense_chars):
        char_counts[containers[page.lines[i].block]] += dense_chars[i]
    titles_before = lengths_to_offsets(
        is_eligible & [line.block.tag == "h1" for line in page.lines]
    )

    def score_container(element: Element) -> int:
        has_title = (
            titles_before[element.end] > titles_before[max(0, element.first - 1)]
        )
        boost = _LANDMARK_WEIGHT if element.landmark else 1
        return (
            char_counts[element]
            * boost
            * (_TITLE_WEIGHT if has_title and element.parent else 1)
        )

    best = max(char_counts, key=score_container)
    return best.landmark if best.landmark and best.landmark.tag == "article" else best


def _expand_article_region(
    page: Page, container: Element, is_dense: np.ndarray, is_prose: np.ndarray
) -> np.ndarray:
    """Return a mask of the article's lines.

    The region runs from the title to the last line in the same kind of container as dense lines.
    """
    # An article may span several elements of the same kind, with other content in between.
    is_multipart = container.classes or container.tag == "section"
    parts = [
        e
        for e in page.elements
        if e.kind == container.kind and is_dense[e.first : e.end].any()
    ]
    mask = _line_mask(page, [container, *parts] if is_multipart else [container])

    dense_kinds = {
        page.lines[i].block.box.kind for i in np.flatnonzero(is_dense & mask)
    }
    if container.parent:
        dense_kinds.add(container.box.kind)
    elif container.kind in dense_kinds:
        # The article text is directly under <body>, so exclude its sibling divs.
        dense_kinds = {container.kind}
    core_lines = [
        i
        for i in np.flatnonzero(mask & is_prose)
        if container.tag == "article" or page.lines[i].block.box.kind in dense_kinds
    ] or np.flatnonzero(mask & is_prose).tolist()
    first, last = core_lines[0], core_lines[-1]

    if container.tag != "article" and all(
        page.lines[i].block.tag != "h1" for i in core_lines
    ):
        preceding_lines = range(max(0, first - _LINES_FROM_TITLE), first)
        first = max(
            (n for n in preceding_lines if page.lines[n].block.tag == "h1"),
            default=first,
        )
        mask[first : core_lines[0]] |= is_prose[first]
    mask[:first] = mask[last + 1 :] = False
    # Among <p> paragraphs, treat a <div> of bare text with a link as an ad. If the article is also
    # bare text, only a trailing action link distinguishes an ad.
    has_paragraphs = any(page.lines[i].block.tag == "p" for i in core_lines)
    for i in np.flatnonzero(mask):
        line = page.lines[i]
        if line.block.tag == "div" and line.block is not container:
            mask[i] = not (
                line.link_chars if has_paragraphs else _trailing_action_link(line)
            )
    return mask


def _trailing_action_link(line: Line) -> str:
    """Return the text of a line's trailing action link, such as "Reply", or an empty string.

    Linked sentences and citation markers do not count as action links.
    """
    link = line.closing_link
    return link if link[:1].isalpha() and not link.endswith((".", "?")) else ""
