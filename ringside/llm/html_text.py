"""Main text extraction from HTML using tag path ratios (Wu et al., "Web News Extraction via Path Ratios", 2013).

Article blocks share a few root-to-leaf tag paths with long, heavily punctuated text, while menus and notices use
other paths. Text length and punctuation counts are aggregated per path, smoothed across related paths and combined
into one score. Paths scoring close to the page's maximum are treated as content. Paths outside the article, which
is declared in the markup or inferred from an initial scoring pass, are down-weighted.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from ringside.llm.tasks import apply_string_udf

THRESHOLD = 0.45
_SMOOTHING = 0.5
_OUTSIDE_ARTICLE_WEIGHT = 0.2
_MIN_ARTICLE_SHARE = 0.1
_NEAR_BEST_RATIO = 0.85
# Blocks shorter than this are treated as labels, such as names or dates, rather than body text.
_LABEL_LENGTH = 40

# Tags grouped by HTML parsing and layout behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp small span strike"
    " strong sub sup time tt u var".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Tags that structure text rather than page layout, and semantic tags that indicate content or boilerplate.
_PROSE_TAGS = _HEADING_TAGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption section header hgroup".split()
)
_PROSE_TAGS |= set("table caption thead tbody tfoot tr th td".split())
_TITLE_TAGS = _HEADING_TAGS | set("caption figcaption dt th td".split())
_ARTICLE_TAGS = frozenset({"article", "main"})
_WIDGET_TAGS = frozenset(
    "button select label svg template object audio video canvas".split()
)
_BOILERPLATE_TAGS = _WIDGET_TAGS | set("nav aside header footer dialog menu".split())

# Boilerplate keywords in class, id and role attributes, and prefixes of modifier names to exclude from matching.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply respond share side sidebar signup"
    " social sponsor sponsored subscribe toolbar topbar".split()
)
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|[^>=]++|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{99,};?")
_PUNCTUATION = ".,;:!?。、，！？؟،।"


class _ElementAttributes(NamedTuple):
    """An element's `classes`, and the `words` in its class, id and role attributes with digits removed."""

    classes: str = ""
    words: frozenset[str] = frozenset()
    hidden: bool = False


@dataclass(slots=True, eq=False)
class _Element:
    """A block element, its direct child tags (`holds`), and whether its first text, once parsed, is a label."""

    tag: str
    parent: _Element | None = None
    names: _ElementAttributes = _ElementAttributes()
    holds: set[str] = field(default_factory=set)
    labelled: bool | None = None

    def step(self) -> tuple:
        """Return the key that groups siblings into a path. It includes child tags for classless layout elements."""
        return (
            self.tag,
            self.names,
            (
                None
                if self.names.classes or self.tag in _PROSE_TAGS
                else frozenset(self.holds)
            ),
        )


@dataclass(slots=True, eq=False)
class _Path:
    """A path of block elements from the root, with aggregate statistics for the elements and blocks at its end.

    `marked` is set if its last element is hidden, is a form, has a boilerplate keyword, or is in a comment thread.
    """

    tag: str
    parent: _Path | None = None
    marked: bool = False
    furniture: bool = False
    in_article: bool = False
    children: dict[tuple, _Path] = field(default_factory=dict)
    elements: int = 0
    labelled: int = 0
    blocks: int = 0
    length: int = 0
    punctuation: int = 0
    linked: int = 0

    def is_candidate(self) -> bool:
        return self.blocks > 0 and not self.furniture

    def is_prose(self) -> bool:
        """Return whether the path ends in a prose tag. Table cells with nested blocks count as layout instead."""
        return self.tag in _PROSE_TAGS and not (self.tag == "td" and self.children)

    def is_menu(self) -> bool:
        return self.tag not in _HEADING_TAGS and 2 * self.linked > self.length

    def text(self) -> int:
        """Return the text length, excluding links and headings."""
        return 0 if self.tag in _HEADING_TAGS else self.length - self.linked

    def is_running_text(self) -> bool:
        return self.is_candidate() and self.text() >= _LABEL_LENGTH * self.blocks

    def ratios(self) -> list[float]:
        """Return the non-link text length and punctuation count, each as a total and a per-block mean."""
        if not self.is_candidate():
            return [0.0] * 4
        length = self.length - self.linked
        punctuation = self.punctuation + 1
        return [length, length / self.blocks, punctuation, punctuation / self.blocks]


class _Page:
    """A page parsed into ordered `blocks` of (element, text, link length), with browser-like tag repair."""

    def __init__(self, source: str):
        self.elements = [_Element("")]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pending = []
        self._linked = 0
        self._in_link = False
        self._muted_tag, self._muted_depth = "", 0
        for text, is_closing, tag, attributes in _tokenize(source):
            if text and not self._muted_depth:
                self._pending.append(
                    html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
                    if "&" in text
                    else text
                )
                self._linked += len(self._pending[-1]) if self._in_link else 0
            if tag in _INLINE_TAGS:
                self._inline(tag, is_closing, attributes)
            elif tag == "br":
                self._pending.append(" ")
            elif tag == "hr" or is_closing and tag == "p" and not self._open_tags["p"]:
                self._end_block()
            elif tag and tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
                self._close(tag) if is_closing else self._enter(tag, attributes)
        self._end_block()

    def _inline(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        if self._muted_depth:
            self._muted_depth += (tag == self._muted_tag) * (-1 if is_closing else 1)
        elif (
            not is_closing
            and ("hidden" in attributes or "none" in attributes)
            and _parse_attributes(attributes).hidden
        ):
            self._muted_tag, self._muted_depth = tag, 1

    def _enter(self, tag: str, attributes: str) -> None:
        self._end_block()
        while tag not in _WIDGET_TAGS and (
            self._open[-1].tag == "p"
            or self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close(self._open[-1].tag)
        if not (tag == "svg" and attributes.endswith("/")):
            self._open[-1].holds.add(tag)
            self.elements.append(
                _Element(tag, self._open[-1], _parse_attributes(attributes))
            )
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if open_count := self._open_tags[tag]:
            self._end_block()
            self._in_link, self._muted_depth = False, 0
            while self._open_tags[tag] == open_count:
                self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            element = self._open[-1]
            self.blocks.append((element, text, min(self._linked, len(text))))
            is_label = len(text) < _LABEL_LENGTH and element.tag not in _TITLE_TAGS
            while element and element.labelled is None:
                element.labelled, element = is_label, element.parent
        self._pending, self._linked = [], 0


def _tokenize(source: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (text, is_closing, tag, attributes) for each text span and the markup after it. The tag may be empty."""
    position = 0
    while match := _MARKUP.search(source, position):
        slash, tag, attributes = match.groups("")
        text = source[position : match.start()]
        tag = tag.lower()
        position = match.end()
        if tag in _RAW_TEXT_ENDS and not slash:
            tag, position = "", _RAW_TEXT_ENDS[tag].search(source, position).end()
        yield text, bool(slash), tag, attributes
    yield source[position:], False, "", ""


def _parse_attributes(attributes: str) -> _ElementAttributes:
    if not attributes:
        return _ElementAttributes()
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = (
        word.lower()
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in _NAME_WORD.findall(name)
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return _ElementAttributes(values.get("class", ""), frozenset(words), bool(hidden))


def _build_paths(page: _Page) -> dict[_Element, _Path]:
    """Map each element to its path, parents before children, and aggregate statistics per path."""
    path_by_element = {page.elements[0]: _Path("")}
    for element in page.elements[1:]:
        parent = path_by_element[element.parent]
        key = element.step()
        attributes = element.names
        if key not in parent.children:
            has_boilerplate_hint = (
                attributes.hidden
                or element.tag == "form"
                or not _BOILERPLATE_WORDS.isdisjoint(attributes.words)
            )
            parent.children[key] = _Path(element.tag, parent, has_boilerplate_hint)
        path = path_by_element[element] = parent.children[key]
        path.elements += 1
        path.labelled += bool(element.labelled)
    for element, text, link_length in page.blocks:
        path = path_by_element[element]
        path.blocks += 1
        path.length += len(text)
        path.punctuation += sum(map(text.count, _PUNCTUATION))
        path.linked += link_length
    return path_by_element


def _sum_subtrees(
    paths: list[_Path], metric: Callable[[_Path], int]
) -> dict[_Path, int]:
    """Return the sum of `metric` over each path and its descendants."""
    totals = {path: int(metric(path)) for path in paths}
    for path in paths[:0:-1]:
        totals[path.parent] += totals[path]
    return totals


def _classify_paths(
    paths: list[_Path], inferred_article_paths: Collection[_Path] = ()
) -> None:
    """Flag which `paths` are boilerplate and which belong to a declared or inferred article."""
    text_lengths = _sum_subtrees(paths, _Path.text)
    main_tag_counts = _sum_subtrees(paths, lambda path: path.tag in ("h1", "main"))
    for path in paths[1:]:
        path.in_article = (
            path.parent.in_article
            or path.tag in _ARTICLE_TAGS
            or path in inferred_article_paths
        )
        is_headline = path.tag == "header" and path.in_article
        # Some sites wrap the entire page in a form or in a layout element named after its sidebar.
        is_wrapper = (
            main_tag_counts[path] and 2 * text_lengths[path] > text_lengths[paths[0]]
        )
        is_boilerplate = (
            path.tag in _BOILERPLATE_TAGS
            and not is_headline
            or path.marked
            and not is_wrapper
        )
        path.furniture = is_boilerplate or path.parent.furniture


def _mark_comment_threads(paths: list[_Path]) -> None:
    """Mark comment threads by structure: repeated elements that follow body text and each start with a label.

    Elements among paragraphs are skipped, as they may be an interview or a glossary. Ancestors whose only
    body text is the thread are also marked, so that the thread's heading is removed too.
    """
    body_path_counts = _sum_subtrees(paths, _Path.is_running_text)
    block_counts = _sum_subtrees(paths, lambda path: path.blocks)
    h1_counts = _sum_subtrees(paths, lambda path: path.tag == "h1")
    containers = {paths[0]: paths[0]}
    for path in paths[1:]:
        containers[path] = (
            containers[path.parent]
            if path.is_prose() and path.tag != "section"
            else path
        )
    paragraph_containers = {
        containers[path]
        for path in paths
        if path.is_running_text() and containers[path] in (path, path.parent)
    }
    seen_body_text = False
    for path in paths[1:]:
        is_repeated = (
            1 < path.elements == path.labelled
            and block_counts[path] >= 2 * path.elements
        )
        if (
            seen_body_text
            and is_repeated
            and body_path_counts[path]
            and containers[path.parent] not in paragraph_containers
        ):
            thread = path
            while body_path_counts[thread] == body_path_counts[path] and not (
                thread.marked or h1_counts[thread]
            ):
                thread.marked, thread = True, thread.parent
        seen_body_text = seen_body_text or path.is_running_text()


def _infer_article_paths(paths: list[_Path]) -> set[_Path]:
    """Return an ancestor of the first `h1` with enough text, falling back to the top-scoring paths' containers.

    Both strategies avoid expanding needlessly into the page layout, which starts where a container has a sibling menu.
    """
    root = paths[0]
    menu_counts = _sum_subtrees(paths, _Path.is_menu)
    text_lengths = _sum_subtrees(paths, lambda path: path.text() * path.is_candidate())
    is_unrepeated = {root: True}
    outer_containers = {root: root}
    for path in paths[1:]:
        is_unrepeated[path] = is_unrepeated[path.parent] and (
            path.is_prose() or path.elements == 1
        )
        is_layout_boundary = (
            path.parent is root or menu_counts[path.parent] > menu_counts[path]
        )
        outer_containers[path] = (
            path
            if is_layout_boundary and not path.is_prose()
            else outer_containers[path.parent]
        )
    unrepeated_lengths = _sum_subtrees(
        paths, lambda path: path.text() * (path.is_candidate() and is_unrepeated[path])
    )

    container = next(
        (path for path in paths if path.tag == "h1" and path.is_candidate()), root
    )
    while (
        text_lengths[container] < _MIN_ARTICLE_SHARE * text_lengths[root]
        or container.is_prose()
    ):
        container = container.parent
    # The headline's container may hold only a summary, with the article body following it.
    while (
        container is not outer_containers[container]
        and 2 * unrepeated_lengths[container]
        < unrepeated_lengths[outer_containers[container]]
    ):
        container = container.parent
    if container is not root:
        return {container}
    scores = _score_paths(paths)
    score_cutoff = _NEAR_BEST_RATIO * max(scores.values(), default=0.0)
    return {
        outer_containers[path]
        for path, score in scores.items()
        if score >= score_cutoff
    }


def _has_article(paths: list[_Path]) -> bool:
    return any(path.in_article and path.is_candidate() for path in paths)


def _compute_edge_weights(paths: list[_Path]) -> dict[_Path, float]:
    """Return the smoothing weight of the edge between each path and its parent.

    An element in the article that only wraps headings, tables, quotes or code counts as prose. One that contains
    only a label or a titled menu, such as an advert, counts as two layout elements.
    """
    text_lengths = _sum_subtrees(paths, _Path.text)
    menu_counts = _sum_subtrees(paths, _Path.is_menu)
    plain_text_counts = _sum_subtrees(
        paths, lambda path: path.blocks > 0 and (path.tag == "p" or not path.is_prose())
    )
    heading_counts = _sum_subtrees(
        paths,
        lambda path: path.tag == "h1"
        or path.tag in _HEADING_TAGS
        and not menu_counts[path.parent],
    )

    def get_edge_weight(path: _Path) -> float:
        if (
            path.is_prose()
            or path.in_article
            and not (plain_text_counts[path] or menu_counts[path])
        ):
            return 1.0
        return (
            _SMOOTHING
            if heading_counts[path] or text_lengths[path] >= _LABEL_LENGTH
            else _SMOOTHING**2
        )

    return {path: get_edge_weight(path) for path in paths}


def _score_paths(paths: list[_Path]) -> dict[_Path, float]:
    """Smooth the ratios over the path tree and combine them into scores. `paths` must list parents before children.

    Each path accumulates the ratios of all others, halved for every layout element between them. Prose elements add
    no decay, so a headline or a one-line quote is scored together with the surrounding paragraphs.
    """
    has_article = _has_article(paths)
    path_weights = {
        path: _OUTSIDE_ARTICLE_WEIGHT if has_article and not path.in_article else 1.0
        for path in paths
    }
    smoothed = {
        path: [path_weights[path] * ratio for ratio in path.ratios()] for path in paths
    }
    edge_weights = _compute_edge_weights(paths)
    for path in paths[:0:-1]:
        pairs = zip(smoothed[path.parent], smoothed[path], strict=True)
        smoothed[path.parent] = [
            parent_ratio + edge_weights[path] * child_ratio
            for parent_ratio, child_ratio in pairs
        ]
    for path in paths[1:]:
        pairs = zip(smoothed[path.parent], smoothed[path], strict=True)
        smoothed[path] = [
            child_ratio
            + edge_weights[path] * (parent_ratio - edge_weights[path] * child_ratio)
            for parent_ratio, child_ratio in pairs
        ]

    def compute_score(path: _Path) -> float:
        length, mean_length, punctuation, mean_punctuation = smoothed[path]
        link_penalty_factor = (
            1.0 if path.tag == "h1" else 1 - (path.linked / path.length) ** 2
        )
        return (
            path_weights[path]
            * link_penalty_factor
            * abs(length * mean_length * punctuation * mean_punctuation) ** 0.25
        )

    return {path: compute_score(path) for path in paths if path.is_candidate()}


def main_text(source: str, threshold: float = THRESHOLD) -> str:
    """Return blocks whose path scores above `threshold` times the best, in page order and separated by blank lines."""
    page = _Page(source)
    path_by_element = _build_paths(page)
    paths = list(dict.fromkeys(path_by_element.values()))
    _classify_paths(paths)
    _mark_comment_threads(paths)
    _classify_paths(paths)
    if not _has_article(paths):
        _classify_paths(paths, _infer_article_paths(paths))
    scores = _score_paths(paths)
    score_cutoff = threshold * max(scores.values(), default=0.0)
    return "\n\n".join(
        [
            text
            for element, text, _ in page.blocks
            if scores.get(path_by_element[element], 0.0) > score_cutoff
        ]
    )


def extract_main_text(
    pages_df: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace `output_col` with the article text of each full HTML page, stripped of markup and boilerplate.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only
    pages produce an empty string. Each input row produces one output row, with no shuffle.
    """
    text = apply_string_udf(
        pages_df, html_col, lambda source: main_text(source, threshold), "string"
    )
    return pages_df.withColumn(output_col, text)
