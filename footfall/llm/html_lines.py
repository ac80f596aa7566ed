"""Strip HTML markup, producing one line per text block and blank lines at layout boundaries."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, split into text blocks and layout containers.
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p"
    " pre summary tbody td tfoot th thead tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section"
    " table".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Elements whose content is never body text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Boilerplate indicators: tag names, ARIA roles, and tokens in the class or id attribute.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright foot footer gdpr masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies reply share sidebar social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes like "has-sidebar" or "tag-social" describe the content and don't indicate boilerplate.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python's int() rejects strings with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
# Each failed search for the end of a tag or comment scans the rest of the page, so cap them.
_MAX_FAILED_SEARCHES = 8

ELSEWHERE, IN_MAIN, IN_ARTICLE = range(3)


class Line(NamedTuple):
    """A block's text, whether it is mostly link text, and the page region that contains it."""

    text: str
    is_link: bool
    region: int


@dataclass(slots=True)
class _Element:
    tag: str
    is_furniture: bool
    first_line: int
    first_piece: int
    landmarks_before: int
    chars_before: int


def _tokenize_attribute_names(attributes: dict[str, str]) -> set[str]:
    names = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return {
        token.lower().rstrip("0123456789")
        for token in _NAME_TOKEN_PATTERN.findall(names)
    }


class _PageParser(HTMLParser):
    """Linear-time HTML parser that expects the whole page in a single ``feed`` call.

    Unterminated markup is skipped up to the next ``>``. The base class would emit it as text and
    rescan the rest of the page for each occurrence.
    """

    def __init__(self):
        super().__init__()
        self._failures: Counter[str] = Counter()

    def _parse_or_skip(self, parse: Callable[[int], int], start: int) -> int:
        if (
            self._failures[parse.__name__] < _MAX_FAILED_SEARCHES
            and (end := parse(start)) >= 0
        ):
            return end
        self._failures[parse.__name__] += 1
        return self.rawdata.find(">", start) + 1 or len(self.rawdata)

    def parse_starttag(self, i):
        return self._parse_or_skip(super().parse_starttag, i)

    def parse_endtag(self, i):
        return self._parse_or_skip(super().parse_endtag, i)

    def parse_comment(self, i, report=True):
        return self._parse_or_skip(super().parse_comment, i)

    def parse_pi(self, i):
        return self._parse_or_skip(super().parse_pi, i)

    def parse_html_declaration(self, i):
        return self._parse_or_skip(super().parse_html_declaration, i)

    def parse_marked_section(self, i, report=True):
        """Skip ``<![`` up to the next ``>``, as browsers do. The base class method may raise."""
        return self.parse_bogus_comment(i, report)


class _MarkupStripper(_PageParser):
    def __init__(self):
        super().__init__()
        self._lines: list[Line] = []
        self._pieces: list[tuple[str, bool]] = []
        self._stack: list[_Element] = []
        self._blocks: list[str] = []
        self._open: Counter[str] = Counter()
        self._furniture: list[tuple[range, int]] = []
        self._invisible = self._landmarks = self._chars = 0

    def _region(self) -> int:
        return (
            IN_ARTICLE
            if self._open["article"]
            else IN_MAIN if self._open["main"] else ELSEWHERE
        )

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        # A heading's id is derived from its text, so it says nothing about the element's role.
        tokens = (
            _tokenize_attribute_names(attributes)
            if attributes and tag not in _HEADING_TAGS
            else set()
        )
        in_code = self._open["pre"] or self._open["code"]
        return (
            tag in _BOILERPLATE_TAGS
            or ((tag == "header" or "header" in tokens) and self._region() == ELSEWHERE)
            or (not in_code and not tokens.isdisjoint(_BOILERPLATE_WORDS))
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )

    def _break_line(self, tag: str) -> None:
        if text := " ".join("".join(fragment for fragment, _ in self._pieces).split()):
            link_chars = sum(
                len(fragment.strip()) for fragment, in_link in self._pieces if in_link
            )
            non_link_text = "".join(
                fragment for fragment, in_link in self._pieces if not in_link
            )
            is_link = link_chars > 0 and link_chars > 2 * sum(
                map(str.isalnum, non_link_text)
            )
            self._lines.append(Line(text, is_link, self._region()))
            self._chars += len(text)
        self._pieces.clear()
        if tag in _LAYOUT_TAGS:
            self._lines.append(Line("", False, self._region()))

    def _close_innermost(self) -> str:
        element = self._stack.pop()
        if element.tag in _TEXT_BLOCK_TAGS or element.tag in _LAYOUT_TAGS:
            self._break_line(self._blocks.pop())
        if element.is_furniture:
            line_range = range(element.first_line, len(self._lines))
            del self._pieces[0 if line_range else element.first_piece :]
            has_landmark = (
                self._landmarks > element.landmarks_before and element.tag != "header"
            )
            self._furniture.append(
                (line_range, has_landmark * (self._chars - element.chars_before))
            )
        self._open[element.tag] -= 1
        self._invisible -= element.tag in _INVISIBLE_TAGS
        return element.tag

    def handle_starttag(self, tag, attrs):
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            parent = self._blocks[-1] if self._blocks else None
            if (parent == "p" and tag != "br") or (
                parent == tag and tag in _SIBLING_CLOSED_TAGS
            ):
                self.handle_endtag(parent)
            self._break_line(tag)
        if tag in _VOID_TAGS:
            return
        is_boilerplate = self._is_furniture(
            tag, {name: value or "" for name, value in attrs}
        )
        start_offsets = (
            len(self._lines),
            len(self._pieces),
            self._landmarks,
            self._chars,
        )
        self._stack.append(_Element(tag, is_boilerplate, *start_offsets))
        self._blocks += [tag] * is_block
        self._open[tag] += 1
        self._invisible += tag in _INVISIBLE_TAGS
        self._landmarks += tag in ("h1", "main")

    def handle_endtag(self, tag):
        if self._open[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in _TEXT_BLOCK_TAGS:
            self._break_line(tag)

    def handle_data(self, data):
        if not self._invisible:
            self._pieces.append((data, self._open["a"] > 0))

    def finish(self) -> list[Line]:
        self.close()
        while self._stack:
            self._close_innermost()
        self._break_line("p")
        blanked_until = 0
        for line_range, landmark_chars in sorted(
            self._furniture, key=lambda span: span[0].start
        ):
            # Keep an element that has an <h1> or <main> and most of the text: it wraps the article.
            if 2 * landmark_chars <= self._chars:
                for i in range(max(line_range.start, blanked_until), line_range.stop):
                    self._lines[i] = Line("", False, self._lines[i].region)
                blanked_until = max(blanked_until, line_range.stop)
        return self._lines


def strip_markup(html: str) -> list[Line]:
    """Return a page's lines with entities decoded, whitespace collapsed and boilerplate blanked."""
    stripper = _MarkupStripper()
    stripper.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    return stripper.finish()
