"""Tokenize HTML into a flat sequence of tags and text nodes."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Standard HTML element categories: void, inline, and not rendered as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)

# Boilerplate around or within an article is identified by these tags, or by these words in a class, id or role.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select textarea".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Class names such as "has-sidebar" or "tag-social" describe a wrapper or a topic, not boilerplate.
_MODIFIER_PREFIX = re.compile(r"(has|with|no|tag|category)[-_]")
_FORM_CONTROL_TAGS = frozenset("button input label select textarea".split())
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Unterminated markup extends to the end of the page, as in a browser. This avoids backtracking and keeps the scan
# linear on inputs where the standard library's parser takes quadratic time.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(?:[!?]|/[^a-z>])[^>]*+>?
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Numeric character references far outside the Unicode range, which can exceed Python's integer conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Token(NamedTuple):
    """A tag such as "p" or "/p", or a text node when `tag` is None. `article` is the id of the enclosing article."""

    tag: str | None
    text: str
    n_words: int
    in_link: bool
    in_furniture: bool
    article: int | None


class _Element(NamedTuple):
    name: str
    invisible: bool
    link: bool
    furniture: bool
    article: int | None


def tokenize_page(html: str) -> list[Token]:
    """Tokenize HTML, skipping comments and invisible elements, decoding entities and tolerating unclosed elements."""
    state, pos = _TokenizerState(), 0
    while markup := _MARKUP.search(html, pos):
        state.add_text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            state.end(tag)
        elif tag:
            attributes = _ATTRIBUTE.findall(markup["attributes"].lower())
            state.start(tag, {name: value.strip("\"'") for name, value in attributes})
            if tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
            elif markup["attributes"].endswith("/") and tag in INVISIBLE_TAGS:
                state.end(tag)
    state.add_text(html[pos:])
    return state.tokens


def find_main_article(tokens: list[Token]) -> int | None:
    """Return the main article's id, preferring one with an `<h1>`, then the highest word count, then the earliest."""
    word_counts, articles_with_h1 = Counter(), set()
    for token in tokens:
        if token.article is not None and not token.in_furniture:
            word_counts[token.article] += token.n_words
            if token.tag == "h1":
                articles_with_h1.add(token.article)
    return max(
        +word_counts,
        key=lambda article: (article in articles_with_h1, word_counts[article]),
        default=None,
    )


class _TokenizerState:
    """Tracks the emitted tokens and the stack of open elements."""

    def __init__(self):
        self.tokens: list[Token] = []
        self._open = [_Element("", False, False, False, None)]
        self._open_names = Counter()

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = (
            tag not in INLINE_TAGS
            and tag not in INVISIBLE_TAGS
            and tag not in _FORM_CONTROL_TAGS
        )
        if is_block and (self._open[-1].name == "p" or not self._open[-1].invisible):
            self._close("p")
        if tag == "a" or (tag in _CLOSED_BY_SIBLING and self._open[-1].name == tag):
            self._close(tag)
        parent = self._open[-1]
        invisible = parent.invisible or tag in INVISIBLE_TAGS or _is_hidden(attributes)
        if not invisible:
            self._add(tag, "")
        if tag not in VOID_TAGS:
            in_article = parent.article is not None
            in_boilerplate = tag != "main" and (
                parent.furniture or _is_boilerplate(tag, attributes, in_article)
            )
            starts_article = tag == "article" and not in_boilerplate
            article = len(self.tokens) if starts_article else parent.article
            self._open.append(
                _Element(
                    tag, invisible, parent.link or tag == "a", in_boilerplate, article
                )
            )
            self._open_names[tag] += 1

    def end(self, tag: str) -> None:
        """Handle an end tag. As in a browser, unmatched end tags other than `</p>` are ignored."""
        closed = self._close(tag) or (tag == "p" and self._open[-1])
        if closed and not closed.invisible:
            self._add(f"/{tag}", "")

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].invisible:
            self._add(
                None,
                unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text)),
            )

    def _add(self, tag: str | None, text: str) -> None:
        parent = self._open[-1]
        self.tokens.append(
            Token(
                tag,
                text,
                len(text.split()),
                parent.link,
                parent.furniture,
                parent.article,
            )
        )

    def _close(self, tag: str) -> _Element | None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while self._open_names[tag]:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.name == tag:
                return element
        return None


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether an element is boilerplate.

    Inside an article, a header is kept as its title, while a nested article is treated as a reader comment.
    """
    if tag in BOILERPLATE_TAGS or tag == ("article" if in_article else "header"):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    return any(
        BOILERPLATE_NAMES.intersection(re.findall("[a-z]+", name))
        for name in names
        if not _MODIFIER_PREFIX.match(name)
    )
