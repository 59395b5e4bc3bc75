"""Parse HTML into blocks of visible text, annotated with features derived from the markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Tag and role names from the HTML and ARIA standards.
_NON_RENDERED_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS.union(
    "p li dt dd td th pre blockquote figcaption caption".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strong sub sup time tt u var wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("li dt dd tr td th option".split())
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog button select svg".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog".split()
)

# Class and id keywords that commonly indicate boilerplate around the main content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related replies share sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_NON_RENDERED_TAG_PATTERN})(?=[\s>]).*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)(?:>|\Z)
            | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[a-z]+")
# Python refuses to parse integers with thousands of digits, and no code point is that long.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A paragraph, heading, list item or other span of text between block-level tags."""

    text: str
    kind: str  # the element's tag name and class
    parent: int  # sequence number of the parent element
    is_prose: bool
    is_links: bool
    in_furniture: bool = False
    in_article: bool = False


BLOCK_TYPE = (
    "STRUCT<text: STRING, kind: STRING, parent: INT, is_prose: BOOLEAN, is_links: BOOLEAN, "
    "in_furniture: BOOLEAN, in_article: BOOLEAN>"
)


class _Element(NamedTuple):
    name: str
    kind: str
    number: int
    part: (
        str | None
    )  # "article", "main", "furniture" (boilerplate), "likely furniture" or None
    first_block: int


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is handled roughly as in browsers: unclosed elements end with their parents,
    unmatched end tags are ignored, and an unterminated comment, script or tag consumes the rest of
    the page.
    """
    parser = _BlockParser()
    tokens = _MARKUP.split(html)
    parser.text(tokens[0])
    for closing_slash, tag, raw_attrs, text in zip(
        *(tokens[i::5] for i in range(2, 6)), strict=True
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attrs)
        if text:
            parser.text(text)
    return parser.finish()


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open = [_Element("", "", 0, None, 0)] * 2
        self.open_names: Counter[str] = Counter()
        self.parts: list[tuple[str, slice]] = []
        self.pending: list[str] = []
        self.elements = self.link_length = 0
        self.in_link = False

    def text(self, text: str) -> None:
        self.pending.append(
            unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
        )
        self.link_length += self.in_link * len(text.strip())

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag == "a":
            self.in_link = "href" in raw_attrs.lower()
            return
        attrs = _parse_attributes(raw_attrs) if raw_attrs else {}
        region = self._part(tag, attrs)
        if tag in _INLINE_TAGS and not region:
            return
        self._end_block()
        if tag in _VOID_TAGS or tag == "svg" and raw_attrs.endswith("/"):
            return
        current_tag = self.open[-1].name
        if (
            current_tag == "p"
            and tag not in _INLINE_TAGS
            or current_tag == tag
            and tag in _SIBLING_CLOSED_TAGS
        ):
            self._close()
        self.elements += 1
        kind = f"{tag}.{attrs.get('class', '')}"
        self.open.append(_Element(tag, kind, self.elements, region, len(self.blocks)))
        self.open_names[tag] += 1

    def end(self, tag: str) -> None:
        if self.open_names[tag]:
            self._end_block()
            while self._close() != tag:
                pass
        elif tag == "a":
            self.in_link = False
        elif tag not in _INLINE_TAGS:
            self._end_block()

    def finish(self) -> list[Block]:
        self._end_block()
        while self.open[-1].name:
            self._close()
        masks = {
            region: [False] * len(self.blocks)
            for region in ("furniture", "article", "main")
        }
        page_length = sum(len(block.text) for block in self.blocks)
        for region, span in self.parts:
            if region == "likely furniture" and not _is_article_wrapper(
                self.blocks[span], page_length
            ):
                region = "furniture"
            if region in masks:
                masks[region][span] = [True] * (span.stop - span.start)
        boilerplate_mask, article_mask = masks["furniture"], masks["article"]
        if not any(
            in_article > in_boilerplate
            for in_article, in_boilerplate in zip(
                article_mask, boilerplate_mask, strict=True
            )
        ):
            article_mask = masks["main"]
        flagged_blocks = zip(self.blocks, boilerplate_mask, article_mask, strict=True)
        return [Block(*block[:-2], *flags) for block, *flags in flagged_blocks]

    def _part(self, tag: str, attrs: dict[str, str]) -> str | None:
        in_content = self.open_names["article"] or self.open_names["main"]
        if tag in _BOILERPLATE_TAGS or tag == "header" and not in_content:
            return "furniture"
        if attrs and tag not in ("html", "body"):
            style = attrs.get("style", "").replace(" ", "")
            is_hidden = "hidden" in attrs or "display:none" in style
            if is_hidden or attrs.get("role") in _BOILERPLATE_ROLES:
                return "furniture"
            # Ignore heading ids, which are usually slugs of the heading text, e.g. "related-work".
            element_id = "" if tag in _HEADING_TAGS else attrs.get("id", "")
            words = _NAME_WORD.findall(f"{attrs.get('class', '')} {element_id}")
            if (
                not _BOILERPLATE_KEYWORDS.isdisjoint(words)
                and not self.open_names["pre"]
            ):
                return "likely furniture"
            if attrs.get("role") == "main":
                return "main"
        if tag == "form":
            return "likely furniture"
        return tag if tag in ("article", "main") else None

    def _close(self) -> str:
        element = self.open.pop()
        self.open_names[element.name] -= 1
        if element.part:
            self.parts.append(
                (element.part, slice(element.first_block, len(self.blocks)))
            )
        return element.name

    def _end_block(self) -> None:
        if not self.pending:
            return
        if text := " ".join("".join(self.pending).split()):
            parent, element = self.open[-2:]
            is_mostly_links = 2 * self.link_length > len(text)
            is_prose = element.name in _PROSE_TAGS
            self.blocks.append(
                Block(text, element.kind, parent.number, is_prose, is_mostly_links)
            )
        self.pending.clear()
        self.link_length = 0


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
    }


def _is_article_wrapper(blocks: list[Block], page_length: int) -> bool:
    """Check whether a form or "with-sidebar" layout contains the headline and most of the text."""
    has_headline = any(block.kind.startswith("h1.") for block in blocks)
    return has_headline and 2 * sum(len(block.text) for block in blocks) > page_length
