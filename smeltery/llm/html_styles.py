"""Detect elements hidden by a page's embedded style sheets.

Detection is conservative to avoid dropping visible text: an unconditional rule must set ``display: none`` on
a simple tag, class or id selector, and no rule that could match the element may set another display value.
"""

import re
from collections.abc import Iterator

from smeltery.llm.html_tree import Element

_UNIVERSAL_SELECTOR = "*"

_DISPLAY_NONE = re.compile(r"display\s*+:\s*+none", re.IGNORECASE)
_DISPLAY = re.compile(r"(?:^|;)\s*+display\s*+:\s*+([\w-]+)")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_NAME = re.compile(r"[.#:]?(?:[\w-]|\\.)++")
_BRACKETED = re.compile(r"\([^)]*+\)*+|\[[^\]]*+\]?")
_COMBINATOR = re.compile(r"[\s>+~]")


def mark_hidden(body: Element, html: str) -> None:
    """Set ``hidden`` on descendants of ``body`` that are hidden by the page's ``style`` elements."""
    if not _DISPLAY_NONE.search(html):
        return
    elements = list(_descendants(body))
    hidden_keys = set()
    visible_keys = set()
    for sheet in (element for element in elements if element.tag == "style"):
        applies_to_screen = sheet.attributes().get("media", "").lower() in (
            "",
            "all",
            "screen",
        )
        for selector, display, is_nested in _parse_display_rules(
            "".join(sheet.children)
        ):
            if display != "none":
                visible_keys.add(_selector_key(selector))
            elif applies_to_screen and not is_nested and _NAME.fullmatch(selector):
                hidden_keys.add(_selector_key(selector))
    if hidden_keys and _UNIVERSAL_SELECTOR not in visible_keys:
        for element in elements:
            keys = _element_selector_keys(element)
            element.hidden = not hidden_keys.isdisjoint(
                keys
            ) and visible_keys.isdisjoint(keys)


def _descendants(element: Element) -> Iterator[Element]:
    for child in element.children:
        if isinstance(child, Element) and child.tag != "template":
            yield child
            yield from _descendants(child)


def _parse_display_rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selector, display, is_nested)`` for each selector whose rule sets ``display``."""
    rule_stack = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", css)):
        for display in set(_DISPLAY.findall(text.lower())) if rule_stack else ():
            yield from (
                (selector.strip(), display, len(rule_stack) > 1)
                for selector in rule_stack[-1].split(",")
            )
        if brace == "{":
            rule_stack.append(text.rpartition(";")[2])
        elif rule_stack:
            rule_stack.pop()


def _selector_key(selector: str) -> str:
    """Return a tag, class or id required to match the selector, falling back to the universal selector."""
    rightmost = _COMBINATOR.split(_BRACKETED.sub("", selector))[-1]
    names = [
        name.replace("\\", "")
        for name in _NAME.findall(rightmost)
        if not name.startswith(":")
    ]
    name = names[-1] if names else _UNIVERSAL_SELECTOR
    return name if name.startswith((".", "#")) else name.lower()


def _element_selector_keys(element: Element) -> list[str]:
    attributes = element.attributes()
    classes = (f".{name}" for name in attributes.get("class", "").split())
    return [element.tag, f"#{attributes.get('id', '')}", *classes]
