"""A lenient HTML parser that builds an element tree, inferring omitted tags as a browser would."""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard that affect parsing.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("ul ol menu dir")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("thead tbody tfoot")
BLOCKS = (HEADINGS | LISTS).union(
    tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    ),
    tag_set(
        "footer form header hgroup hr legend li listing main nav p pre search section summary table xmp"
    ),
)
_VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("tr caption")
_SCOPE_TAGS = CELLS | tag_set("button caption object table template")

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _SCOPE_TAGS | LISTS),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _SCOPE_TAGS | tag_set("dl"))),
    **dict.fromkeys(CELLS, (CELLS | tag_set("caption"), tag_set("table"))),
    "tr": (tag_set("tr caption"), tag_set("table")),
    "option": (tag_set("option"), tag_set("select")),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), tag_set("ruby"))),
    "a": (tag_set("a"), _SCOPE_TAGS | BLOCKS),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE_TAGS | BLOCKS)),
}

# As in browsers, elements that are nested deeper than this become siblings. No text is lost.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

# Truncate long decimal character references before decoding to stay within Python's int conversion digit limit.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    tag: str
    source: str = ""
    children: list["Element | str"] = field(default_factory=list)
    hidden: bool = False

    def attributes(self) -> dict[str, str]:
        """Return attributes keyed by lowercase name, keeping the first occurrence of any duplicate."""
        return {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(self.source))
        }


def parse_html(html: str) -> Element:
    """Parse a page and return its body element. Head content is included too and hidden by tag when rendered."""
    builder = _OpenElementStack()
    for token in _tokenize(html):
        if isinstance(token, str):
            builder.stack[-1].children.append(token)
        elif token[0]:
            builder.end(token[1])
        else:
            builder.start(*token[1:])
    return builder.stack[0]


def decode_entities(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text


def _tokenize(html: str) -> Iterator[str | tuple[str, str, str]]:
    """Yield text strings and ``(slash, name, attributes)`` tag tuples, skipping comments and declarations."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield decode_entities(html[pos : match.start()])
        (slash, name, raw_attrs), pos = match.groups(), match.end()
        if name:
            yield slash, (tag := name.lower()), raw_attrs
            if tag in _RAW_TEXT_TAGS and not slash:
                start = pos
                pos = _RAW_TEXT_END[tag].search(html, pos).start()
                yield (
                    decode_entities(html[start:pos])
                    if tag in ("textarea", "title")
                    else html[start:pos]
                )
    yield decode_entities(html[pos:])


class _OpenElementStack:
    def __init__(self) -> None:
        self.stack = [Element("body")]

    def start(self, tag: str, raw_attrs: str) -> None:
        if (
            tag in ("html", "head", "body", "colgroup")
            or tag in _TABLE_PARTS
            and not self._find(("table",))
        ):
            return
        if tag in BLOCKS:
            self._close(("p",), _SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _TABLE_PARTS:
            parent_tags = (
                ("tr", *ROW_GROUPS)
                if tag in CELLS
                else ROW_GROUPS if tag == "tr" else ()
            )
            del self.stack[self._find(("table", *parent_tags)) + 1 :]
            if tag in CELLS and self.stack[-1].tag != "tr":
                self.start("tr", "")
        del self.stack[_MAX_DEPTH:]
        self.stack[-1].children.append(element := Element(tag, raw_attrs))
        self.stack.append(element)
        if tag in _VOID_TAGS or raw_attrs.endswith("/") and self._find(("svg", "math")):
            self.stack.pop()

    def end(self, tag: str) -> None:
        if tag == self.stack[-1].tag and len(self.stack) > 1:
            self.stack.pop()
        elif tag in ("p", "br"):
            if not self._close((tag,), _SCOPE_TAGS):
                self.stack[-1].children.append(Element(tag))
        elif tag in ("table", "template"):
            self._close((tag,), ())
        elif tag in _TABLE_PARTS:
            self._close((tag,), ("table",))
        else:
            self._close(HEADINGS if tag in HEADINGS else (tag,), _SCOPE_TAGS)

    def _find(
        self, target_tags: Collection[str], boundary_tags: Collection[str] = ()
    ) -> int:
        """Return the depth of the innermost open element in ``target_tags``, or 0 if none is in scope."""
        for depth in range(len(self.stack) - 1, 0, -1):
            if (tag := self.stack[depth].tag) in target_tags:
                return depth
            if tag in boundary_tags:
                break
        return 0

    def _close(
        self, target_tags: Collection[str], boundary_tags: Collection[str]
    ) -> bool:
        """Close the innermost matching element in scope. Closing an inline element leaves its nested blocks open."""
        depth = self._find(target_tags, boundary_tags)
        if depth:
            tag = self.stack[depth].tag
            descendants = self.stack[depth + 1 :]
            is_inline = (
                tag not in BLOCKS and tag not in _TABLE_PARTS and tag not in _SCOPE_TAGS
            )
            self.stack[depth:] = [
                element
                for element in descendants
                if is_inline and element.tag in BLOCKS
            ]
        return depth > 0
