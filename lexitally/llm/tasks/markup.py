"""Extract text lines from an HTML page and classify each line by its markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line roles, as indicated by the markup: boilerplate, unmarked, or article prose.
FURNITURE, UNMARKED, PROSE = range(3)

# HTML tags, grouped by how the parser handles them.
_HIDDEN_TAGS = set(
    "script style title template noscript svg iframe object select textarea".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th caption figcaption".split()
)
_BOILERPLATE_TAGS = set("nav aside footer form menu dialog button".split())
_BLOCK_TAGS = (_PROSE_TAGS | _BOILERPLATE_TAGS) - {"button"} | set(
    "address article body br center details div dl fieldset figure header hgroup hr main ol "
    "section summary table tr ul".split()
)
_AUTO_CLOSED_TAGS = set("li dt dd td th tr".split())
# Keywords in a class, id or ARIA role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer login masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "search share sidebar signup social sponsor sponsored subscribe toolbar".split()
)
_SITE_HEADER_PATTERN = re.compile(r"(?<!\S)(site[-_])?header(?!\S)")
# Class names such as "has-sidebar" describe a wrapper, not the component that they mention.
_WRAPPER_NAME_PATTERN = re.compile(r"(?<![a-z])(has|with|no)[-_]\S*")


class _Element(NamedTuple):
    """An open element, with flags derived from its own markup and that of its ancestors."""

    tag: str = ""
    unshown: bool = False
    furniture: bool = False
    main: bool = False
    article: bool = False
    prose: bool = False
    link: bool = False

    def child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role")))
        ).lower()
        words = (
            set(re.findall("[a-z]+", _WRAPPER_NAME_PATTERN.sub("", names)))
            if names
            else set()
        )
        tag_and_role = (tag, attributes.get("role"))
        is_main = "main" in tag_and_role
        is_article = "article" in tag_and_role
        if is_article:
            # An article's classes can name any topic, so the keyword list does not apply.
            # Nested articles are treated as comments.
            is_boilerplate = self.article or "comment" in words
        elif tag == "header" or (names and _SITE_HEADER_PATTERN.search(names)):
            # Keep an article's own header, since it contains the headline.
            is_boilerplate = not (self.article or self.main)
        else:
            has_keyword = tag not in (
                "html",
                "body",
            ) and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
            is_boilerplate = has_keyword or tag in _BOILERPLATE_TAGS
        return _Element(
            tag,
            self.unshown or tag in _HIDDEN_TAGS or "hidden" in attributes,
            (self.furniture or is_boilerplate) and not is_main,
            self.main or is_main,
            self.article or is_article,
            tag in _PROSE_TAGS or (self.prose and tag not in _BLOCK_TAGS),
            self.link or tag == "a",
        )


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title = ""
        self.lines: list[tuple[str, _Element]] = []
        self._open = [_Element()]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._holder: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self._close("p")
            if tag in _AUTO_CLOSED_TAGS and self._open[-1].tag == tag:
                self._close(tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._open[-1].child(tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title += data
        if element.unshown:
            return
        if data.strip():
            if self._holder and self._holder.furniture != element.furniture:
                # Drop inline boilerplate, such as an ad or button, from the surrounding line.
                if element.furniture:
                    return
                self.end_line()
            if self._holder is None or self._holder.link:
                self._holder = element
        self._parts.append(data)

    def end_line(self) -> None:
        if self._holder:
            self.lines.append((" ".join("".join(self._parts).split()), self._holder))
        self._parts, self._holder = [], None

    def _close(self, tag: str) -> None:
        while self._n_open[tag]:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return


def parse_page(html: str) -> dict[str, object]:
    """Parse an HTML page into its ``title``, visible text ``lines`` and per-line ``roles``."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    content = [element for _, element in parser.lines if not element.furniture]
    has_article = any(e.article for e in content)
    has_main = any(e.main for e in content)

    def get_role(element: _Element) -> int:
        if element.furniture or (has_main and not element.main):
            return FURNITURE
        if element.article and element.prose:
            return PROSE
        outside_article = has_article and not element.article
        return (
            FURNITURE
            if (element.link or outside_article) and element.tag != "h1"
            else UNMARKED
        )

    return {
        "title": parser.title,
        "lines": [text for text, _ in parser.lines],
        "roles": [get_role(element) for _, element in parser.lines],
    }
