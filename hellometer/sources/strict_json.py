"""Parse a single JSON document with no limit on nesting depth or value size."""

from __future__ import annotations

import json
import re

_WHITESPACE = re.compile(r"[ \t\n\r]*")


def parse_object(text: str) -> dict | None:
    """Parse a JSON object, or return None for other input. Numbers become floats; the last duplicate key is kept."""
    try:
        try:
            document = _DECODER.decode(text)
        except RecursionError:
            document = _decode_iteratively(text)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def replace_lone_surrogates(text: str) -> str:
    """Replace each unpaired surrogate with a question mark, since JSON allows them but UTF-8 doesn't."""
    return text.encode(errors="replace").decode()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)


def _decode_iteratively(text: str) -> object:
    """Decode JSON using an explicit stack for objects and arrays. Only scalars go through the recursive decoder."""
    position = _WHITESPACE.match(text).end()

    def accept(token: str) -> bool:
        nonlocal position
        found = text.startswith(token, position)
        position = _WHITESPACE.match(text, position + found).end()
        return found

    def parse_scalar() -> object:
        nonlocal position
        value, end = _DECODER.raw_decode(text, position)
        position = _WHITESPACE.match(text, end).end()
        return value

    root = []
    stack = [root]
    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            key = parse_scalar() if text.startswith('"', position) else None
            if key is None or not accept(":"):
                raise ValueError(f"a key is expected at {position}")
        value = {} if accept("{") else [] if accept("[") else parse_scalar()
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        if isinstance(value, (dict, list)) and not accept(_get_closing_bracket(value)):
            stack.append(value)
            continue
        while stack[-1] is not root and accept(_get_closing_bracket(stack[-1])):
            stack.pop()
        if stack[-1] is root and position == len(text):
            return root[0]
        if stack[-1] is root or not accept(","):
            raise ValueError(f"unexpected text at {position}")


def _get_closing_bracket(container: dict | list) -> str:
    return "}" if isinstance(container, dict) else "]"
