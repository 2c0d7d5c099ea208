"""Parse entries from board pages and post cards from search pages.

Stored pages are not valid XML, so Spark's ``xpath`` functions cannot read them. This minimal HTML parser supports
only what the two page layouts need, and is much faster than the standard library's general-purpose parser.
"""

import re
import sys
from collections.abc import Iterator
from html import unescape

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The ids, classes and attribute values that make up the site's page layouts.
BOARD_ID = "pl_top_realtimehot"
RESULT_LIST_PATH = ("m-main", "m-wrap", "m-con-l")
CARD_CLASS = "card-wrap"
CARD_ACTION = "feed_list_item"
CARD_CONTENT_PATH = ("card", "card-feed", "content")
TEXT_CLASS = "txt"
PREVIEW_NODE = "feed_list_content"
FULL_TEXT_NODE = "feed_list_content_full"

# HTML void elements, and the open elements that each start tag implicitly closes.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_IMPLIED_END_TAGS = {"p": {"p"}, "div": {"p"}, "li": {"li"}}
# A table section, row or cell closes all open elements inside its nearest allowed parent.
_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_ALLOWED_PARENT_TAGS = {
    **dict.fromkeys(_TABLE_SECTION_TAGS, {"table"}),
    "tr": {"table", *_TABLE_SECTION_TAGS},
    **dict.fromkeys(("td", "th"), {"table", *_TABLE_SECTION_TAGS, "tr"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | script(?=[\s/>]).*?(?:</script\s*>|\Z)
           | style(?=[\s/>]).*?(?:</style\s*>|\Z)
           | (/?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>  # a tag, the only part that is kept
           | [a-z].*                                                # a tag that is cut off
           | [!?/][^>]*+>?
        )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In attribute values, decode only semicolon-terminated entities so that "&copy=1" in a URL is preserved.
_ENTITY_PATTERN = re.compile(r"&#?\w+;", re.ASCII)


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits must not fail the job.
        return text


class _Tag:
    """An HTML tag, parsed from the text between its angle brackets."""

    def __init__(self, source: str):
        (name, *_), *attributes = _ATTRIBUTE_PATTERN.findall(source)
        self.name = name.lower()
        self.attributes = {
            key.lower(): "".join(value_groups)
            for key, *value_groups in reversed(attributes)
        }
        self.classes = (self.get("class") or "").split()
        self.is_end = source.startswith("/")
        is_self_closing = source == f"{name}/" or source.endswith((" /", '"/', "'/"))
        self.has_content = not (is_self_closing or self.name in _VOID_TAGS)
        self.ends, self.holders = _IMPLIED_END_TAGS.get(
            self.name, ()
        ), _ALLOWED_PARENT_TAGS.get(self.name)

    def get(self, attribute: str) -> str | None:
        value = self.attributes.get(attribute)
        return (
            _ENTITY_PATTERN.sub(lambda entity: _decode_entities(entity[0]), value)
            if value and "&" in value
            else value
        )


# A (start tag, content) pair, where the content is a list of child elements and undecoded text nodes.
_Element = tuple[_Tag, list]

# The same few tags make up most of every page, so short tags are stored in a bounded cache.
_tag_cache: dict[str, _Tag] = {}


def _parse_and_cache_tag(source: str) -> _Tag:
    if len(_tag_cache) >= 10_000:
        _tag_cache.clear()
    return (
        _tag_cache.setdefault(source, _Tag(source))
        if len(source) <= 200
        else _Tag(source)
    )


def _parse_html(html: str) -> list:
    content_stack, name_stack = [[]], [""]
    parts = _MARKUP_PATTERN.split(html)
    for source, text in zip(parts[1::2], parts[2::2]):
        if source:
            tag = _tag_cache.get(source) or _parse_and_cache_tag(source)
            if not tag.is_end:
                has_allowed_parent = tag.holders and not tag.holders.isdisjoint(
                    reversed(name_stack)
                )
                while (
                    name_stack[-1] in tag.ends
                    or has_allowed_parent
                    and name_stack[-1] not in tag.holders
                ):
                    del content_stack[-1], name_stack[-1]
                content_stack[-1].append((tag, content := []))
                if tag.has_content:
                    content_stack.append(content)
                    name_stack.append(tag.name)
            elif tag.name in name_stack:
                while name_stack.pop() != tag.name:
                    content_stack.pop()
                content_stack.pop()
        if text:
            content_stack[-1].append(text)
    return content_stack[0]


def _iter_descendants(content: list, node_type: type = tuple) -> Iterator:
    """Yield all descendant elements, or text nodes if ``node_type=str``, in document order."""
    stack = content[::-1]
    while stack:
        node = stack.pop()
        if type(node) is node_type:
            yield node
        if type(node) is tuple:
            stack += node[1][::-1]


def _find_children(parents: list[_Element], name: str) -> list[_Element]:
    return [
        node
        for _, content in parents
        for node in content
        if type(node) is tuple and node[0].name == name
    ]


def _find_by_class(content: list, name: str, class_name: str) -> Iterator[_Element]:
    return (
        node
        for node in _iter_descendants(content)
        if class_name in node[0].classes and node[0].name == name
    )


def _find_by_class_path(
    content: list | None, div_classes: tuple[str, ...]
) -> list | None:
    """Descend into the first ``div`` of each class in turn and return the innermost content, or None if not found."""
    for class_name in div_classes:
        _, content = next(
            _find_by_class(content or [], "div", class_name), (None, None)
        )
    return content


def _first_direct_text(elements: list[_Element]) -> str | None:
    return next(
        (
            _decode_entities(node)
            for _, content in elements
            for node in content
            if type(node) is str
        ),
        None,
    )


def board_entries(html: str) -> list[tuple[str | None, str | None, str | None]] | None:
    """Return ``(title, heat, href)`` for each board row with a second cell, or None if the page has no board."""
    boards = [
        element
        for element in _iter_descendants(_parse_html(html))
        if element[0].get("id") == BOARD_ID
    ]
    if not boards:
        return None
    entries = []
    for row in _find_children(
        _find_children(_find_children(boards, "table"), "tbody"), "tr"
    ):
        if cell := _find_children([row], "td")[1:2]:
            links = _find_children(cell, "a")
            href = next(
                (tag.get("href") for tag, _ in links if "href" in tag.attributes), None
            )
            entries.append(
                (
                    _first_direct_text(links),
                    _first_direct_text(_find_children(cell, "span")),
                    href,
                )
            )
    return entries


def post_cards(html: str) -> list[tuple[str | None, str | None]] | None:
    """Return ``(preview, full_text)`` for each post card, or None if the page has no result list."""
    results = _find_by_class_path(_parse_html(html), RESULT_LIST_PATH)
    if results is None:
        return None
    cards = []
    for card, card_content in _find_by_class(results, "div", CARD_CLASS):
        if card.get("action-type") == CARD_ACTION:
            texts: dict[str | None, str] = {}
            for paragraph, content in _find_by_class(
                _find_by_class_path(card_content, CARD_CONTENT_PATH) or [],
                "p",
                TEXT_CLASS,
            ):
                texts.setdefault(
                    paragraph.get("node-type"),
                    "".join(map(_decode_entities, _iter_descendants(content, str))),
                )
            cards.append((texts.get(PREVIEW_NODE), texts.get(FULL_TEXT_NODE)))
    return cards
