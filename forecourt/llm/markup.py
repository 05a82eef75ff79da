"""Parse a web page into text blocks and score the containers that hold them."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# HTML element categories.
RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes"
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select svg template "
    "video".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th tr ul".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)

# Classes that describe a page's state or topic rather than the element's role in the layout.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|no|with|is|tag|category|author|status)[-_]"
)

TOKEN_PATTERN = re.compile(
    rf"([^<]+)|<!--.*?(?:-->|\Z)|<({RAW_TEXT_TAGS})(?=[\s>]).*?(?:</\2\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*>?|<\Z|(<)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

ROOT = "/"

# Deeper containers share the path of their ancestor at this depth. No text is lost.
MAX_PATH_DEPTH = 48

# A container's score is that of its own text plus this fraction of its child containers' scores.
# This favors the innermost container around most of the text, unless an outer one has the title.
INNER_SHARE = 0.7
TITLE_BONUS = 1.5

# Minimum link count and link density to classify an unmarked list or container as a menu.
MENU_MIN_LINKS = 3
MENU_LINK_DENSITY = 0.75


@dataclass
class _Element:
    tag: str
    parent: _Element | None
    path: str = ROOT
    is_silent: bool = False
    is_article_header: bool = False
    is_link: bool = False
    is_suspect: bool = False
    is_dropped: bool = False
    has_title: bool = False
    holds_article: bool = False
    unnamed_children: int = 0
    links: int = 0
    chars: int = 0
    link_chars: int = 0
    score: float = 0.0


class Page:
    """A parsed page with its text ``blocks`` and the ``best_path`` of its top-scoring container.

    Blocks are (container path, text) pairs in document order. Malformed markup is handled much as
    in a browser, and unclosed elements extend to the end of the page. Boilerplate blocks are
    omitted, except for the title in an article's own header. Forms, and elements flagged only by
    their class, are treated as layout wrappers rather than boilerplate if they contain the title or
    the main element and most of the page's text.
    """

    def __init__(self, html: str):
        self._top = _Element("", None)
        self._elements = [self._top]
        self._open: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._texts: list[tuple[_Element, str]] = []
        for text, _, slash, tag, attributes, bracket in TOKEN_PATTERN.findall(html):
            if text or bracket:
                self._add(text or bracket)
            elif slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._finish_block()
        self._drop_furniture()
        self.best_path = self._best_container()
        self.blocks = [
            (element.path, text)
            for element, text in self._texts
            if not element.is_dropped
        ]

    def _add(self, text: str) -> None:
        current = self._top
        if not current.is_silent:
            self._pieces.append(unescape(text))
            char_count = len(text.strip())
            current.chars += char_count
            if current.is_link:
                current.link_chars += char_count
            else:
                current.score += char_count

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._texts.append((self._top, text))
            self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and not self._top.is_silent):
            self._finish_block()
        if tag in BLOCK_TAGS and self._open["p"]:
            self._end("p")
        while self._top.tag in IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._top.tag)
        is_self_closing = tag not in BLOCK_TAGS and attributes[-2:] in (
            "/",
            " /",
            '"/',
            "'/",
        )
        if tag in VOID_TAGS or tag in ("html", "head", "body") or is_self_closing:
            return

        parent = self._top
        self._top = element = _Element(tag, parent, parent.path)
        self._elements.append(element)
        self._open[tag] += 1
        if parent.is_silent and not (parent.is_article_header and tag == "h1"):
            element.is_silent = True
            return
        selector, has_boilerplate_keyword, is_hidden = _parse_attributes(attributes)
        element.is_article_header = (
            parent.tag == "article" and f"{tag}{selector}".endswith("header")
        )
        element.is_silent = (
            is_hidden
            or element.is_article_header
            or tag in BOILERPLATE_TAGS
            or (has_boilerplate_keyword and tag not in BLOCK_TAGS)
        )
        element.is_suspect = tag in BLOCK_TAGS and (
            has_boilerplate_keyword or tag == "form"
        )
        element.is_link, element.links = parent.is_link or tag == "a", int(tag == "a")
        element.has_title = element.holds_article = tag in ("h1", "main")
        if tag in CONTAINER_TAGS and parent.path.count("/") <= MAX_PATH_DEPTH:
            if not selector and tag in ("div", "td"):
                parent.unnamed_children += 1
                selector = f"[{parent.unnamed_children}]"
            element.path = f"{parent.path}{tag}{selector}/"

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
        while self._open[tag]:
            current = self._top
            # A misnested inline end tag does not close the block that contains it.
            if (
                current.tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and tag not in BOILERPLATE_TAGS
            ):
                break
            self._open[current.tag] -= 1
            self._top = current.parent
            if current.tag == tag:
                break

    def _drop_furniture(self) -> None:
        root, *descendants = self._elements
        for element in reversed(descendants):
            parent = element.parent
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.holds_article |= element.holds_article
        for element in descendants:
            is_menu = (
                element.links >= MENU_MIN_LINKS
                and element.tag in ("div", "ul", "ol", "td")
                and element.link_chars >= MENU_LINK_DENSITY * element.chars
            )
            is_layout = element.holds_article and 2 * element.chars > root.chars
            is_boilerplate = (element.is_suspect or is_menu) and not is_layout
            element.is_dropped = element.parent.is_dropped or is_boilerplate

    def _best_container(self) -> str | None:
        scores: dict[str, float] = {}
        root, *descendants = self._elements
        for element in reversed(descendants):
            parent = element.parent
            if element.is_dropped:
                continue
            if element.path == parent.path:
                parent.score += element.score
                parent.has_title |= element.has_title
            else:
                parent.score += INNER_SHARE * element.score
                bonus = (
                    TITLE_BONUS if element.has_title or element.tag == "article" else 1
                )
                scores[element.path] = max(
                    scores.get(element.path, 0), bonus * element.score
                )
        scores[ROOT] = root.score
        return max(scores, key=scores.get) if root.score else None


def _parse_attributes(source: str) -> tuple[str, bool, bool]:
    """Return the normalized selector and flags for boilerplate keywords and hidden elements."""
    if not source:
        return "", False, False
    attributes = {
        name.lower(): "".join(value).lower()
        for name, *value in ATTRIBUTE_PATTERN.findall(source)
    }
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )
    raw_names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    # Strip numbers and hashes from names, since they vary from page to page.
    names = {
        tuple(word for word in re.split(r"[\W_]+", name) if word.isalpha())
        or tuple(re.findall(r"^[a-z]+", name))
        for name in raw_names
        if not MODIFIER_CLASS_PATTERN.match(name)
    }
    has_boilerplate_keyword = any(
        not BOILERPLATE_KEYWORDS.isdisjoint(words) for words in names
    )
    return (
        "".join(f".{'-'.join(words)}" for words in sorted(names) if words),
        has_boilerplate_keyword,
        is_hidden,
    )
