"""Parse an HTML page into a flat list of text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from farelane.llm.extraction.marks import BoilerplateLevel, classify_tag

# Inline elements, which do not start a new text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_MATHML_TAGS = frozenset(
    "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
    "munderover semantics".split()
)
_INLINE_VOID_TAGS = frozenset("img source wbr".split())
# Void elements, and elements whose content is excluded from the extracted text.
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
_IGNORED_TAGS = frozenset(
    "annotation audio canvas datalist iframe noscript object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_CELLS, _TERMS = ("td", "th"), ("dd", "dt")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure prose. Their blocks are attributed to the enclosing container.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)

# Every alternative also matches at end of input, so malformed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|textarea|title)(?=[\s/>])(?!(?:[^<>]*["'\s])?/>).*?(?:</(?P=raw)[^>]*>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|["'\s])/\Z""")
# Truncate decimal character references to eight digits, which is already outside the Unicode range.
# Python raises an error when converting a string with thousands of digits to an int.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its inherited state and aggregated content statistics.

    ``container`` is the nearest non-prose element, and ``marked`` is the nearest element with a boilerplate ``mark``.
    Either may be the element itself. ``words`` counts the non-link words in the block range ``[start, end)``.
    """

    tag: str
    parent: "Element | None" = None
    container: "Element | None" = None
    marked: "Element | None" = None
    mark: BoilerplateLevel = BoilerplateLevel.NONE
    zone: int = 0
    in_header: bool = False
    is_unread: bool = False
    holds_title: bool = False
    words: int = 0
    link_words: int = 0
    start: int = 0
    end: int = 0


class Block(NamedTuple):
    """The text between two block-level tags, with its innermost enclosing element."""

    text: str
    words: int
    link_words: int
    element: Element


def split_blocks(page: str) -> list[Block]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed.

    Malformed HTML is tolerated. Hidden inline elements are dropped from their block, as are inline elements marked
    as boilerplate unless they are inside <code> or <pre>.
    """
    parser, offset = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        parser.text(page[offset : match.start()])
        offset = match.end()
        if match["tag"] and (tag := match["tag"].lower()) not in _INLINE_VOID_TAGS:
            is_inline = parser.is_inline(tag)
            on_start, on_end = (
                (parser.start_inline, parser.end_inline)
                if is_inline
                else (parser.start, parser.end)
            )
            if match["end"]:
                on_end(tag)
            else:
                on_start(tag, match["attributes"])
    parser.text(page[offset:])
    return parser.finish()


@dataclass(slots=True)
class _SkippedElement:
    """An inline element whose text is skipped until its matching end tag or until its parent closes."""

    tag: str
    depth: int
    unclosed: int = 1


class _BlockParser:
    """Tracks the stack of open elements and collects text into blocks, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        root = Element("")
        root.container = root
        self._open, self._open_tags = [root], Counter()
        self._link_depth: int | None = None
        self._skipped: _SkippedElement | None = None
        self._blocks = []
        self._pieces = []
        self._link_words = 0
        self._in_code = False

    def text(self, fragment: str) -> None:
        if not fragment or self._open[-1].is_unread or self._skipped:
            return
        if "&" in fragment:
            fragment = html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", fragment))
        self._pieces.append(fragment)
        if self._link_depth is not None:
            self._link_words += len(fragment.split())

    def is_inline(self, tag: str) -> bool:
        """Return whether a tag is inline. Custom elements such as <x-term> or <o:p> are inline only within prose."""
        if "-" in tag or ":" in tag:
            return self._open[-1].tag in PROSE_TAGS and not self._open_tags[tag]
        return tag in _INLINE_TAGS or tag in _MATHML_TAGS

    def start_inline(self, tag: str, attributes: str) -> None:
        if self._skipped:
            self._skipped.unclosed += tag == self._skipped.tag
            return
        hints = classify_tag(tag, attributes)
        in_code = self._in_code or self._open_tags["pre"]
        if (
            hints.is_hidden or hints.mark >= BoilerplateLevel.NAMED and not in_code
        ) and not _SELF_CLOSING_PATTERN.search(attributes):
            self._skipped = _SkippedElement(tag, len(self._open))
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else None
        elif tag == "code":
            self._in_code = True

    def end_inline(self, tag: str) -> None:
        if self._skipped and tag == self._skipped.tag:
            self._skipped.unclosed -= 1
            self._skipped = self._skipped if self._skipped.unclosed else None
        elif tag == "a":
            self._link_depth = None
        elif tag == "code":
            self._in_code = False

    def start(self, tag: str, attributes: str) -> None:
        if self._skipped and tag in _VOID_TAGS:
            return
        if tag not in _IGNORED_TAGS and not self._open[-1].is_unread:
            self._end_block()
            while tag not in _VOID_TAGS and self._open[-1].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close()
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            self._open.append(_build_element(tag, attributes, self._open[-1]))
            self._open[-1].start = len(self._blocks)
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if not self._open[-1].is_unread:
            self._end_block()
        while self._open_tags[tag] and self._close().tag != tag:
            pass

    def finish(self) -> list[Block]:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        self._open[0].end = len(self._blocks)
        return self._blocks

    def _close(self) -> Element:
        element = self._open.pop()
        element.end = len(self._blocks)
        self._open_tags[element.tag] -= 1
        element.parent.words += element.words
        element.parent.link_words += element.link_words
        element.parent.holds_title |= element.holds_title
        if self._link_depth is not None and self._link_depth > len(self._open):
            self._link_depth = None
        if self._skipped and self._skipped.depth > len(self._open):
            self._skipped = None
        return element

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            block = Block(
                " ".join(words),
                len(words),
                min(self._link_words, len(words)),
                self._open[-1],
            )
            block.element.words += block.words - block.link_words
            block.element.link_words += block.link_words
            self._blocks.append(block)
        self._pieces, self._link_words = [], 0


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    hints = classify_tag(tag, attributes)
    element = Element(
        tag,
        parent,
        mark=hints.mark,
        zone=max(hints.zone, parent.zone),
        in_header=parent.in_header or hints.is_header,
        is_unread=parent.is_unread or tag in _IGNORED_TAGS or hints.is_hidden,
        holds_title=tag == "h1",
    )
    element.container = parent.container if tag in PROSE_TAGS else element
    element.marked = element if hints.mark else None if tag == "main" else parent.marked
    return element
