"""Parse HTML into a tree of visible elements, inferring omitted optional tags."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li main nav p pre section summary table".split()
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)

# Scope boundaries: a tag inside one of these cannot close an element outside it.
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPE_TAGS = frozenset({"table", "template"})

# Start tag -> (tags it implicitly closes, scope boundaries that limit the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(ROW_GROUP_TAGS, (_TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)),
}

# As in browsers, elements nested deeper than this are flattened but keep their text.
_MAX_DEPTH = 128

_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)"
)
_CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)


class Element(NamedTuple):
    """An HTML element with its computed style. Children are elements and visible text nodes."""

    tag: str
    attributes: dict
    style: dict
    children: list


def parse_visible_tree(html: str) -> Element:
    """Parse a page and return its body element with hidden content removed."""
    builder = _TreeBuilder()
    # Treat marked sections as comments, as browsers do. HTMLParser would reject unknown ones.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    return builder.open[0]


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = (
        "script",
        "style",
        "iframe",
        "noembed",
        "noframes",
        "textarea",
    )

    def __init__(self):
        super().__init__()
        # Stack of open elements. Closing one out of order leaves None to keep positions valid.
        self.open: list[Element | None] = [Element("body", {}, {}, [])]
        self._positions: dict[str, list[int]] = defaultdict(list)
        self._depth = 1
        self._rules: dict[str, dict] = {}

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in CELL_TAGS and self.open[-1].tag in ROW_GROUP_TAGS | {"table"}:
            self.handle_starttag("tr", [])

        parent = self.open[-1]
        attributes = dict(reversed(attrs))
        element = Element(tag, attributes, self._style(tag, attributes, parent), [])
        if _is_rendered(element, parent):
            parent.children.append(element)
            if self._depth >= _MAX_DEPTH:
                element = element._replace(children=parent.children)
        if tag not in _VOID_TAGS:
            self._positions[tag].append(len(self.open))
            self.open.append(element)
            self._depth += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS and tag not in BLOCK_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        scope = (
            _TABLE_SCOPE_TAGS
            if tag in _TABLE_PART_TAGS or tag == "table"
            else _SCOPE_TAGS
        )
        position = self._find(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
        if position is None:
            if tag in ("br", "p"):
                self.open[-1].children.append(Element(tag, {}, {}, []))
        elif tag in ("a", "b", "code", "em", "font", "i", "s", "small", "strong", "u"):
            # Close a misnested formatting element without closing its open descendants.
            self._end(position)
        else:
            self._end_from(position)

    def handle_data(self, data):
        parent = self.open[-1]
        if parent.tag == "style" and parent.attributes.get("media") != "print":
            self._read_rules(data)
        elif parent.style.get("visibility") not in (
            "hidden",
            "collapse",
        ) and not _is_collapsed(parent):
            parent.children.append(data)

    def _find(self, tags, scope) -> int | None:
        """Return the stack position of the innermost open element in ``tags``, if in scope."""
        position = self._innermost(tags)
        if position and (
            position == len(self.open) - 1 or position >= self._innermost(scope)
        ):
            return position
        return None

    def _innermost(self, tags) -> int:
        """Return the last stack position of any of ``tags``, or 0 (the body) if none is open."""
        return max(
            (positions[-1] for tag in tags if (positions := self._positions.get(tag))),
            default=0,
        )

    def _close(self, tags, scope) -> None:
        while (position := self._find(tags, scope)) is not None:
            self._end_from(position)

    def _end(self, position: int) -> None:
        """Close the element at ``position``, which must be the innermost one with its tag."""
        self._positions[self.open[position].tag].pop()
        self.open[position] = None
        self._depth -= 1
        while self.open[-1] is None:
            self.open.pop()

    def _end_from(self, position: int) -> None:
        while len(self.open) > position:
            self._end(len(self.open) - 1)

    def _style(self, tag: str, attributes: dict, parent: Element) -> dict:
        """Compute the style: inherited values, then tag, class and id rules, then inline style."""
        style = {
            name: value for name, value in parent.style.items() if name != "display"
        }
        if self._rules:
            class_selectors = (
                f".{name}" for name in (attributes.get("class") or "").split()
            )
            for selector in (tag, *class_selectors, f"#{attributes.get('id') or ''}"):
                style.update(self._rules.get(selector, ()))
        if inline_style := attributes.get("style"):
            style.update(_CSS_DECLARATION_PATTERN.findall(inline_style.lower()))
        return style

    def _read_rules(self, stylesheet: str) -> None:
        """Parse and store a stylesheet's unconditional rules. Only simple selectors can match."""
        depth, selectors = 0, ""
        parts = re.split("([{}])", _CSS_COMMENT_PATTERN.sub("", stylesheet))
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                depth, selectors = depth + 1, "" if depth else text.rpartition(";")[2]
                continue
            depth = max(depth - 1, 0)
            if declarations := _CSS_DECLARATION_PATTERN.findall(text.lower()):
                for selector in selectors.split(","):
                    self._rules.setdefault(selector.strip(), {}).update(declarations)


def _is_collapsed(element: Element) -> bool:
    return element.tag in ("details", "dialog") and "open" not in element.attributes


def _is_rendered(element: Element, parent: Element) -> bool:
    default_display = "none" if "hidden" in element.attributes else None
    return (
        element.tag not in _NON_RENDERED_TAGS
        and element.style.get("display", default_display) != "none"
        and (
            not _is_collapsed(parent)
            or (parent.tag, element.tag) == ("details", "summary")
        )
    )
