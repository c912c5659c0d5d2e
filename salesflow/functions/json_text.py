"""Taking objects out of JSON texts while everything else keeps its value."""

from __future__ import annotations

import json
from collections.abc import Callable


class _Number(str):
    """A number as it was written."""


class _Object(list):
    """An object as its members in order, repeated names included."""


def without_objects(text: str, unwanted: Callable[[list[tuple[str, object]]], bool]) -> tuple[str, int]:
    """The text without the objects that ``unwanted`` names by their members, and how many they were.

    Objects are found at any depth; one inside another that goes is not counted. An unwanted
    member of an object goes with its name, and an unwanted whole text becomes ``null``. A text
    that loses nothing comes back as it was.
    """
    gone = 0

    def kept(value) -> str | None:
        nonlocal gone
        if isinstance(value, _Object):
            if unwanted(value):
                gone += 1
                return None
            members = ((name, kept(member)) for name, member in value)
            return "{" + ",".join(f"{json.dumps(name)}:{member}" for name, member in members if member is not None) + "}"
        if isinstance(value, list):
            return "[" + ",".join(element for element in map(kept, value) if element is not None) + "]"
        return str(value) if isinstance(value, _Number) else json.dumps(value)

    value = json.loads(text, object_pairs_hook=_Object, parse_int=_Number, parse_float=_Number, parse_constant=_Number, strict=False)
    rest = kept(value)
    return (text, 0) if not gone else (rest or "null", gone)
