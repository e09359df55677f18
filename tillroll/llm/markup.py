"""Lenient single-pass HTML parser that extracts text and candidate main-content containers."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?[a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Void elements, and raw text elements whose content is neither markup nor visible text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Elements that can contain a whole article, and all elements that start a new text block.
_CONTAINER_TAGS = set("article center div form main section td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_OTHER_BLOCK_TAGS = set(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _OTHER_BLOCK_TAGS
# Open elements that each start tag implicitly closes. Other block tags only close an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Boilerplate is detected by tag, by ARIA role, or by a keyword in a class or id.
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer header label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORD_PATTERN = re.compile(
    """(main|page|side|site|sub|top)?
       (ad|advert|advertisement|advertising|aside|banner|breadcrumb|comment|consent|cookie|disqus
        |foot|footer|gdpr|header|masthead|menu|modal|nav|navigation|newsletter|notice|overlay|pager
        |pagination|popup|promo|related|replies|reply|respond|share|sharing|side|signup|social
        |sponsor|sponsored|subscribe|toolbar|topbar|widget)
       s?(area|bar|box|list|slot|wrap|wrapper)?""",
    re.IGNORECASE | re.VERBOSE,
)
# Classes such as has-sidebar or tag-ads describe the page rather than the element.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?:category|has|is|no|tag|with|without)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBER_OR_HASH_PATTERN = re.compile(r"(?<![^\W_])[^\W_]*\d[^\W\d_][^\W_]*|\d+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_BLOCK_SEPARATOR = "\n"
_MAX_PATH_DEPTH = 8
_SCORE_DECAY = 0.6  # Fraction of a container's score that propagates to its parent
_ARTICLE_WEIGHT = 1.5
_MENU_LINKS, _MENU_SHARE = 3, 0.8


class Container(NamedTuple):
    """A candidate content element: its literal and generalised paths, score and text run range.

    Containers with the same ``series`` have identical literal paths and may be parts of the same
    text. An element that wraps paragraphs but has no identifying class or id is too generic to
    group this way, so it has no series unless it is a ``<section>``.
    """

    paths: tuple[str, str]
    series: int | None
    score: float
    start: int
    end: int


def scan(html: str) -> Iterator[tuple[str, str, str]]:
    """Tokenize HTML, yielding ``(preceding text, tag name, raw attributes)`` for each tag.

    Tag names are lowercased, and end tags keep their slash (``/p``). The name is empty for
    comments, raw text elements such as scripts, and the trailing text.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        text = html[pos : match.start()]
        tag = (match[1] or "").lower()
        pos = match.end()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not match[2].endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            tag = ""
        yield text, tag, match[2]
    yield html[pos:], "", ""


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict by lowercase name, keeping the first of duplicates."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attrs))
    return {name.lower(): "".join(values) for name, *values in matches}


def unescape_html(text: str) -> str:
    """Decode HTML character references, tolerating numeric references of any length."""
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


@dataclass(eq=False)
class _Element:
    tag: str
    steps: tuple[tuple[str, str], ...]
    series: int
    block_depth: int  # Stack index of the nearest block element, which may be this one
    first_run: int
    first_container: int
    is_furniture: bool = False
    seems_furniture: bool = False
    is_article: bool = False
    is_link: bool = False
    is_part: bool = False
    chars: int = 0
    linked_chars: int = 0
    links: int = 0
    score: float = 0.0
    has_main: bool = False
    has_title: bool = False
    has_own_title: bool = False
    paragraphs: int = 0


class Page:
    """A parsed page with boilerplate (menus, headers, footers, ads, forms, comments, etc.) removed.

    ``containers`` lists the remaining containers in post-order. A container's score counts its own
    non-link text in full and that of nested containers at a reduced weight, so the innermost
    container that holds most of the prose scores highest.
    """

    def __init__(self, html: str):
        self.containers: list[Container] = []
        self._runs: list[str] = []
        self._stack = [_Element("body", (("body", "body"),), 0, 0, 0, 0)]
        self._series: dict[tuple, int] = {}
        self._depths: dict[str, list[int]] = defaultdict(list)
        for text, tag, raw_attrs in scan(html.removeprefix("\ufeff")):
            if text:
                self._add_text(unescape_html(text))
            if tag.startswith("/"):
                self._end(tag[1:])
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, raw_attrs)
        self._close_from(1)
        score = self._stack[0].score
        self.containers.append(
            Container(("body", "body"), None, score, 0, len(self._runs))
        )

    def best_paths(self) -> tuple[str, str]:
        return max(self.containers, key=lambda container: container.score).paths

    def text_at(self, path: str) -> str:
        """Return the text of the best container at ``path`` and its series, one block per line."""
        candidates = [
            container for container in self.containers if path in container.paths
        ]
        best = max(candidates, key=lambda container: container.score)
        parts = (
            [c for c in candidates if c.series == best.series]
            if best.series
            else [best]
        )
        runs = (run for part in parts for run in self._runs[part.start : part.end])
        blocks = (
            " ".join(block.split()) for block in "".join(runs).split(_BLOCK_SEPARATOR)
        )
        return "\n".join(filter(None, blocks))

    def _add_text(self, text: str) -> None:
        self._runs.append(text.replace(_BLOCK_SEPARATOR, " "))
        element = self._stack[-1]
        num_chars = len(text.strip())
        element.chars += num_chars
        element.score += num_chars

    def _start(self, tag: str, raw_attrs: str) -> None:
        stack, is_block = self._stack, tag in _BLOCK_TAGS
        if is_block:
            while stack[stack[-1].block_depth].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close_from(stack[-1].block_depth)
            self._runs.append(_BLOCK_SEPARATOR)
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and not is_block and tag != "a"
        ):
            return
        parent = stack[-1]
        block_depth = len(stack) if is_block else parent.block_depth
        start_indices = len(self._runs), len(self.containers)
        element = _Element(
            tag, parent.steps, parent.series, block_depth, *start_indices
        )
        element.is_furniture, element.seems_furniture = (
            tag in _BOILERPLATE_TAGS,
            tag == "form",
        )
        element.is_article, element.has_main = tag == "article", tag == "main"
        element.has_title = element.has_own_title = tag == "h1"
        element.paragraphs = int(tag == "p")
        names = (
            _apply_attributes(element, parse_attributes(raw_attrs)) if raw_attrs else []
        )
        if tag in _HEADING_TAGS or self._depths["pre"] or self._depths["code"]:
            element.seems_furniture = (
                False  # Keep e.g. <h2 id=related-work> and code comments
            )
        if tag in _CONTAINER_TAGS:
            name_variants = (names, map(_generalise_name, names))
            step = tuple(
                ".".join([tag, *sorted(set(variant))]) for variant in name_variants
            )
            element.steps = (*parent.steps, step)[-_MAX_PATH_DEPTH:]
            element.series = self._series.setdefault(
                (parent.series, step), len(self._series) + 1
            )
            element.is_part = bool(names) or tag == "section"
        self._depths[tag].append(len(stack))
        stack.append(element)

    def _end(self, tag: str) -> None:
        if self._depths[tag]:
            element = self._stack[depth := self._depths[tag][-1]]
            must_close = (
                element.is_link or element.is_furniture or element.seems_furniture
            )
            # A formatting end tag, as in <b><p>one</b> two</p>, doesn't close blocks opened in it.
            if must_close or tag in _BLOCK_TAGS or self._stack[-1].block_depth < depth:
                self._close_from(depth)
        elif tag == "p":
            self._runs.append(_BLOCK_SEPARATOR)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._depths[element.tag].pop()
            if is_dropped := _should_drop(element):
                del (
                    self._runs[element.first_run :],
                    self.containers[element.first_container :],
                )
            if element.tag in _BLOCK_TAGS:
                self._runs.append(_BLOCK_SEPARATOR)
            if not is_dropped:
                self._keep(element, self._stack[-1])

    def _keep(self, element: _Element, parent: _Element) -> None:
        if element.is_link:
            element.linked_chars, element.links, element.score = element.chars, 1, 0.0
        if element.tag in _CONTAINER_TAGS:
            score = element.score
            if element.is_article or element.has_own_title:
                score = _ARTICLE_WEIGHT * (element.chars - element.linked_chars)
            series = (
                element.series if element.is_part or not element.paragraphs else None
            )
            paths = tuple(map(">".join, zip(*element.steps)))
            run_range = element.first_run, len(self._runs)
            self.containers.append(Container(paths, series, score, *run_range))
            element.score *= _SCORE_DECAY
        else:
            parent.has_own_title |= element.has_own_title
        parent.chars += element.chars
        parent.linked_chars += element.linked_chars
        parent.links += element.links
        parent.score += element.score
        parent.paragraphs += element.paragraphs
        parent.has_main |= element.has_main
        parent.has_title |= element.has_title


def _apply_attributes(element: _Element, attrs: dict[str, str]) -> list[str]:
    """Set the element's flags from ``attrs``. Return its classes, falling back to a div's id."""
    element.is_link = element.tag == "a" and attrs.pop("href", None) is not None
    if not attrs:
        return []
    role = attrs.get("role", "").lower()
    element.has_main |= role == "main"
    element.is_article |= role == "article" or attrs.get("itemprop") == "articleBody"
    element.is_furniture |= (
        role in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    )
    classes, ids = (
        [
            name
            for name in attrs.get(attribute, "").split()
            if not _DESCRIPTIVE_CLASS_PATTERN.match(name)
        ]
        for attribute in ("class", "id")
    )
    words = _NAME_WORD_PATTERN.findall(" ".join(map(_generalise_name, classes + ids)))
    element.seems_furniture |= any(map(_BOILERPLATE_WORD_PATTERN.fullmatch, words))
    return classes or (ids if element.tag == "div" else [])


def _generalise_name(name: str) -> str:
    """Mask numbers and hashes in a class or id, since they can vary between a site's pages."""
    return _NUMBER_OR_HASH_PATTERN.sub("#", name)


def _should_drop(element: _Element) -> bool:
    """Return whether to drop the element as boilerplate.

    An element that contains the main content is always kept. Suspected boilerplate
    (``seems_furniture``) and link-heavy elements are also kept if they appear to wrap an article.
    """
    if element.has_main:
        return False
    if element.is_furniture:
        return True
    if element.has_title and (element.paragraphs > 1 or element.is_article):
        return False
    is_menu = (
        element.links >= _MENU_LINKS
        and element.linked_chars > _MENU_SHARE * element.chars
    )
    return element.seems_furniture or (is_menu and not element.is_article)
