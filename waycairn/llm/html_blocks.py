"""Parse an HTML page into text blocks annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

BLOCKS_SCHEMA = (
    "array<struct<text string, link_chars int, zone int, heading int, parent int>>"
)
# A block's zone: boilerplate, unmarked, main content or article.
FURNITURE, UNMARKED, MAIN, ARTICLE = -1, 0, 1, 2
# Suspected boilerplate: a form, or an element with a boilerplate-like name. Either may also wrap the whole content.
_SUSPECT = -2
# Minimum characters for a suspect element to count as a content wrapper, unless it contains marked content.
_MIN_WRAPPED_CHARS = 200

# HTML tags grouped by layout behaviour.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr noscript picture q "
    "rp rt ruby s samp script select small source span strike strong style sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes script style textarea title".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Tags whose end tag may be omitted, mapped to the open elements they implicitly close.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    _COMMENT_WORDS,
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup related share sharing sidebar "
    "social subscribe widget".split(),
)
# Keywords that describe the layout or position of a boilerplate element.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box buttons container content entry form icons inline inner left links "
    "list main page panel post posts right section signup site slot stories this tools top wrap wrapper".split()
)
# Headings that start a comment section.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+|one) (?:comments?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?):?"
    r"|comments \(\d+\)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Full class names and ids that mark an article or the main content of a page.
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?:article|entry|post|story)(?:-(?:body|content|text))?"
)
_MAIN_NAME_PATTERN = re.compile(r"content|main|(?:main|page)-content")
# Modifier classes such as "has-sidebar" or "tag-social" describe a layout or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|-)(?:has|with|no|tag|category)-")

# Matches a comment, declaration or tag, even if truncated at the end of the page, so none is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_BREAK_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z0-9])|_+")
_ZERO_PADDING_PATTERN = re.compile(r"(?<=&#)0+(?=[0-9])")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class _Element(NamedTuple):
    """An open element and the state inherited from its ancestors.

    ``container`` and ``parent`` are the ids of the enclosing block elements, and ``suspect`` is the id of the innermost
    suspect element. ``is_vouched_for`` is true if markup inside that suspect element marks this one as content.
    """

    tag: str = ""
    zone: int = UNMARKED
    suspect: int = 0
    is_vouched_for: bool = False
    hidden: bool = False
    in_link: bool = False
    heading: int = 0
    container: int = 0
    parent: int = 0


def parse_page_blocks(html: str) -> list[tuple]:
    """Return a page's visible blocks in order, as ``BLOCKS_SCHEMA``. Runs in linear time even on malformed HTML."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS and not markup["attributes"].endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
        elif tag:
            parser.open(tag, markup["attributes"], pos)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks()


class _PageParser:
    """Track the stack of open elements and buffer the text of the current block."""

    def __init__(self):
        self._blocks: list[tuple[str, int, _Element]] = []
        self._suspect_around: dict[int, int] = {}
        self._stack = [_Element()]
        self._open_tags = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._after_break = False
        self._thread: int | None = None

    def blocks(self) -> list[tuple]:
        """Return the completed blocks. Suspect elements count as boilerplate unless they wrap the main content."""
        wrapper_ids = {0}
        suspect_id = self._holder_of_content()
        while suspect_id:
            wrapper_ids.add(suspect_id)
            suspect_id = self._suspect_around[suspect_id]
        return [
            (
                text,
                link_chars,
                element.zone if element.suspect in wrapper_ids else FURNITURE,
                element.heading,
                element.parent,
            )
            for text, link_chars, element in self._blocks
        ]

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        if tag == "br" and not self._after_break:
            # A single <br> is whitespace. Two in a row end the block.
            self.add_text(" ")
            self._after_break = True
            return
        if tag not in _INLINE_TAGS:
            self.end_block()
            if tag != "br":
                self.close("p")
        if self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self._stack[-1].tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(("'/", '"/', " /"))
            and attributes != "/"
        ):
            self._suspect_around[element_id] = self._stack[-1].suspect
            self._stack.append(
                _create_element(self._stack[-1], tag, attributes, element_id)
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed = self._stack.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag not in _INLINE_TAGS:
                self.end_block()
                self._thread = (
                    None if closed.container == self._thread else self._thread
                )
            if closed.tag == tag:
                break

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            decoded = (
                unescape(
                    _OVERSIZED_CHARREF_PATTERN.sub(
                        "�", _ZERO_PADDING_PATTERN.sub("", text)
                    )
                )
                if "&" in text
                else text
            )
            self._parts.append((decoded, self._stack[-1]))
            self._after_break &= text.isspace()

    def end_block(self) -> None:
        parts, self._parts = self._parts, []
        text_elements = [element for text, element in parts if text.strip()]
        if not text_elements:
            return
        # Drop inline boilerplate, such as an advert span, from the surrounding text.
        primary_element = max(text_elements, key=lambda element: element.zone)
        if primary_element.zone != FURNITURE:
            parts = [
                (text, element) for text, element in parts if element.zone != FURNITURE
            ]
        link_chars = sum(
            len(" ".join(text.split())) for text, element in parts if element.in_link
        )
        text = " ".join("".join(text for text, _ in parts).split())
        # A comment thread extends from its heading to the end of the heading's parent element.
        if (
            self._thread is None
            and primary_element.heading > 1
            and not link_chars
            and _COMMENTS_HEADING_PATTERN.fullmatch(text)
        ):
            self._thread = primary_element.parent
        self._blocks.append(
            (
                text,
                link_chars,
                (
                    primary_element
                    if self._thread is None
                    else primary_element._replace(zone=FURNITURE)
                ),
            )
        )

    def _holder_of_content(self) -> int:
        """Return the id of the suspect element with the most weighted non-link text, or 0 if non-suspect text scores highest."""
        char_counts = Counter({0: 0})
        marked_char_counts = Counter()
        for text, link_chars, element in self._blocks:
            if element.zone != FURNITURE:
                if element.heading == 1 and element.is_vouched_for:
                    return element.suspect
                char_counts[element.suspect] += len(text) - link_chars
                marked_char_counts[element.suspect] += (
                    len(text) - link_chars
                ) * element.is_vouched_for
        candidates = [
            suspect_id
            for suspect_id in char_counts
            if not suspect_id
            or marked_char_counts[suspect_id]
            or char_counts[suspect_id] >= _MIN_WRAPPED_CHARS
        ]
        # Weight marked content 10x, and text outside any suspect element 4x.
        return max(
            candidates,
            key=lambda suspect_id: (
                char_counts[suspect_id] + 9 * marked_char_counts[suspect_id]
            )
            * (1 if suspect_id else 4),
        )


def _create_element(
    parent: _Element, tag: str, attribute_text: str, element_id: int
) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    is_block = tag not in _INLINE_TAGS
    own_zone = _classify_element(parent.zone, tag, attributes)
    return _Element(
        tag=tag,
        zone=(
            FURNITURE
            if own_zone == FURNITURE
            else max(parent.zone, own_zone) if own_zone > UNMARKED else parent.zone
        ),
        suspect=element_id if own_zone == _SUSPECT else parent.suspect,
        is_vouched_for=own_zone > UNMARKED
        or parent.is_vouched_for
        and own_zone == UNMARKED,
        hidden=parent.hidden or tag in _INVISIBLE_TAGS or bool(is_hidden),
        in_link=parent.in_link or tag == "a" and "href" in attributes,
        heading=_HEADING_LEVELS.get(tag, parent.heading),
        container=element_id if is_block else parent.container,
        parent=parent.container if is_block else parent.parent,
    )


def _classify_element(parent_zone: int, tag: str, attributes: dict[str, str]) -> int:
    """Return the zone implied by an element's own markup, or ``_SUSPECT``, given its parent's zone."""
    if tag == "main" or attributes.get("role") == "main":
        return MAIN
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return UNMARKED
    raw_names = " ".join(
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    )
    names = [
        name
        for name in _WORD_BREAK_PATTERN.sub("-", raw_names).lower().split()
        if not _MODIFIER_CLASS_PATTERN.search(name)
    ]
    boilerplate_hints = {tag} & _BOILERPLATE_TAGS
    for words in (set(re.findall("[a-z]+", name)) for name in names):
        # Inside the content, a name such as "related-work" describes a section's topic.
        is_topic_name = (
            parent_zone > UNMARKED and not words <= _BOILERPLATE_WORDS | _LAYOUT_WORDS
        )
        boilerplate_hints |= words & (
            _ADVERT_WORDS | _COMMENT_WORDS if is_topic_name else _BOILERPLATE_WORDS
        )
    if parent_zone > UNMARKED:
        # A header inside the content holds its title, so it is not boilerplate.
        boilerplate_hints.discard("header")
    if boilerplate_hints and (
        tag in boilerplate_hints
        or tag in _INLINE_TAGS
        or boilerplate_hints & _COMMENT_WORDS
    ):
        return FURNITURE
    if boilerplate_hints or tag == "form":
        return _SUSPECT
    if tag == "article" or any(map(_ARTICLE_NAME_PATTERN.fullmatch, names)):
        return ARTICLE
    return MAIN if any(map(_MAIN_NAME_PATTERN.fullmatch, names)) else UNMARKED
