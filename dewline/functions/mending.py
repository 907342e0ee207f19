"""Repair known producer errors in a raw event, leaving all other bytes unchanged."""

from __future__ import annotations

import json
import re

from dewline.schemas import MEASURE_COLUMNS, SCHEMA_VERSION

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Matches a bracket or a string (with its trailing colon if it is a field name).
_TOKEN = re.compile(rb'(?s)[\[\]{}]|("(?:[^"\\]++|\\.)*+"?)(\s*+:)?')
_NAIVE_TIMESTAMP = re.compile(r"[0-9-]+[T ][0-9:.,]+")


def repair_event(value: bytes) -> bytes:
    """Strip the BOM, append ``Z`` to naive timestamps, unquote the version, and convert decimal commas to points."""
    value = value.removeprefix(_BYTE_ORDER_MARK)
    for path, literal in sorted(
        _find_string_fields(value).items(), key=lambda field: -field[1].start()
    ):
        text = _decode_json_string(literal[0]) or ""
        repaired = literal[0]
        if path in (("event_time",), ("emitted_at",)) and _NAIVE_TIMESTAMP.fullmatch(
            text
        ):
            repaired = repaired[:-1] + b'Z"'
        elif path == ("schema_version",) and text == str(SCHEMA_VERSION):
            repaired = text.encode()
        elif path in [("payload", name) for name in MEASURE_COLUMNS] and "," in text:
            repaired = json.dumps(text.replace(",", ".")).encode()
        if repaired != literal[0]:
            value = value[: literal.start()] + repaired + value[literal.end() :]
    return value


def _find_string_fields(value: bytes) -> dict[tuple[str | None, ...], re.Match[bytes]]:
    """Return matches for string values in the top two levels, keyed by path. Duplicate keys use the last value."""
    fields, path = {}, []
    for token in _TOKEN.finditer(value):
        if token[0] in b"[{":
            path.append(None)
        elif token[0] in b"]}":
            del path[-1:]
        elif 0 < len(path) <= 2 and token[2]:
            path[-1] = _decode_json_string(token[1])
            fields.pop(tuple(path), None)
        elif len(path) <= 2:
            fields[tuple(path)] = token
    return fields


def _decode_json_string(literal: bytes) -> str | None:
    try:
        return json.loads(literal.decode())
    except ValueError:
        return None
