"""Parsing of HTML pages into a tree of layout boxes and their text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import count

CONTENT = "content"
FURNITURE = "furniture"
NEUTRAL = "neutral"

# HTML tags, grouped by how they are parsed.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = set(
    "template svg select datalist button label object video audio canvas".split()
)
_BOX_TAGS = set(
    "article aside center dialog div fieldset footer form header main menu nav search section".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup legend li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_PASSAGE_TAGS = set("dl ol p pre table ul".split())
# Elements with optional end tags, mapped to (tags they implicitly close, scope tags that stop the search for those).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# Tags, roles, ids and classes that commonly mark the boilerplate around a page's main content.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav search".split())
_BOILERPLATE_NAMES = set(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu "
    "menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
_CONTENT_NAMES = {"article", "articlebody", "main"}
# Classes with these prefixes describe an element's state or topic rather than its role, e.g. "has-sidebar".
_DESCRIPTIVE_CLASSES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the largest code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Box:
    """A layout element. ``label`` is unique among its siblings and consistent across a site's pages."""

    parent: int
    label: str
    role: str
    style: list[str] = field(default_factory=list)
    characters: int = 0
    link_characters: int = 0
    has_headline: bool = False


def _tokens(html: str) -> Iterator[tuple[str, str, str | None, str]]:
    """Yield (preceding text, end-tag slash, tag name, attributes) for each markup token."""
    position = 0
    while markup := _MARKUP.search(html, position):
        slash, tag, attributes = markup.groups()
        tag = tag and tag.lower()
        yield html[position : markup.start()], slash, tag, attributes
        position = markup.end()
        if tag in _RAW_TEXT_ENDS and not slash and not attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
    yield html[position:], "", None, ""


def _parse_attributes(attributes: str) -> tuple[list[str], set[str], bool]:
    """Return the words in an element's id and classes, its declared roles, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('id', '')} {values.get('class', '')}".split()
    words = _NAME_WORD.findall(
        " ".join(name for name in names if not name.startswith(_DESCRIPTIVE_CLASSES))
    )
    roles = set(
        f"{values.get('role', '')} {values.get('itemprop', '')}".lower().split()
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return [word.lower() for word in words], roles, bool(hidden)


class Page:
    """A parsed page: its ``boxes``, parents first, and its text ``blocks`` in order, each with its box index.

    ``passages`` holds a passage id for each block. Blocks in the same paragraph, list or table share an id.

    Accepts any input, including malformed HTML. Unclosed elements end with their parent; stray end tags are ignored.
    """

    def __init__(self, html: str):
        self.boxes = [Box(-1, "", NEUTRAL)]
        self.blocks: list[tuple[int, str]] = []
        self.passages: list[int] = []
        self._open = [("", 0, False, False, 0)]
        self._passage_numbers = count(1)
        self._open_tags = Counter()
        self._labels = Counter()
        self._text = []
        self._link_characters = 0
        self._in_link = False
        for text, slash, tag, attributes in _tokens(
            _LONG_REFERENCE.sub(r"&#0\1", html.removeprefix("\ufeff"))
        ):
            if text and not self._open[-1][2]:
                self._text.append(unescape(text))
                self._link_characters += len(text.strip()) if self._in_link else 0
            if tag == "a":
                self._in_link = not slash and "href" in attributes.lower()
            elif tag in ("br", "hr"):
                self._end_block()
            elif slash:
                self._close(tag)
            elif tag and tag not in _VOID_TAGS:
                self._start(tag, attributes)
        self._end_block()
        self._clear_wrappers()

    def _start(self, tag: str, attributes: str) -> None:
        names, roles, hidden = (
            _parse_attributes(attributes) if attributes else ([], set(), False)
        )
        if tag not in _BLOCK_TAGS and tag not in _BOX_TAGS:
            hidden = tag in _NON_PROSE_TAGS or hidden and tag not in ("html", "body")
            if (hidden or self._open_tags[tag]) and not attributes.endswith("/"):
                self._push(tag, self._open[-1][1], True, False)
            return
        self._end_block()
        self._close_implied(tag)
        _, box_index, within_hidden, within_content, _ = self._open[-1]
        self.boxes[box_index].style.append(tag)
        self.boxes[box_index].has_headline |= tag in ("h1", "main")
        role = _classify_role(tag, names, roles, within_content)
        if (
            tag in _BOX_TAGS
            or role != NEUTRAL
            or not within_content
            and (names or tag in ("ul", "td"))
        ):
            label = f"{tag}.{'.'.join(names[:2])}"
            self._labels[box_index, label] += 1
            self.boxes.append(
                Box(box_index, f"{label}[{self._labels[box_index, label]}]", role)
            )
            box_index = len(self.boxes) - 1
        self._push(
            tag, box_index, hidden or within_hidden, within_content or role == CONTENT
        )

    def _push(
        self, tag: str, box_index: int, hidden: bool, within_content: bool
    ) -> None:
        passage_id = (
            next(self._passage_numbers) if tag in _PASSAGE_TAGS else self._open[-1][4]
        )
        self._open.append((tag, box_index, hidden, within_content, passage_id))
        self._open_tags[tag] += 1

    def _close_implied(self, tag: str) -> None:
        if self._open_tags["p"]:
            self._close("p")
        sibling_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[sibling] for sibling in sibling_tags):
            nearest = next(
                name
                for name, *_ in reversed(self._open)
                if name in sibling_tags or name in scope_tags
            )
            if nearest in sibling_tags:
                self._close(nearest)

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BOX_TAGS:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            box_index = self._open[-1][1]
            self.blocks.append((box_index, text))
            self.passages.append(self._open[-1][4] or next(self._passage_numbers))
            self.boxes[box_index].characters += len(text)
            self.boxes[box_index].link_characters += min(
                self._link_characters, len(text)
            )
            self._in_link = False
        self._text, self._link_characters = [], 0

    def _clear_wrappers(self) -> None:
        """Reclassify boilerplate boxes that contain the headline and most of the text as neutral page wrappers."""
        char_counts = [box.characters for box in self.boxes]
        total_chars = sum(char_counts)
        for box_index, box in reversed(list(enumerate(self.boxes))[1:]):
            char_counts[box.parent] += char_counts[box_index]
            self.boxes[box.parent].has_headline |= box.has_headline
            if (
                box.role == FURNITURE
                and box.has_headline
                and 2 * char_counts[box_index] > total_chars
            ):
                box.role = NEUTRAL


def _classify_role(
    tag: str, names: list[str], roles: set[str], within_content: bool
) -> str:
    if tag in _BOILERPLATE_TAGS or _BOILERPLATE_NAMES.intersection([*names, *roles]):
        return FURNITURE
    if (
        (tag == "header" or "header" in names)
        and not within_content
        and not {"article", "entry", "post"} & set(names)
    ):
        return FURNITURE
    return CONTENT if tag in _CONTENT_NAMES or roles & _CONTENT_NAMES else NEUTRAL
