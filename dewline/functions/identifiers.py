"""Deterministic identifiers for events and results."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, sha1, translate


def uuid5(name: Column, namespace: uuid.UUID = uuid.NAMESPACE_DNS) -> Column:
    """Return the lowercase, hyphenated version 5 UUID of ``name`` (RFC 4122)."""
    digest = sha1(concat(lit(namespace.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        concat(lit("5"), digest.substr(14, 3)),
        concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )


def event_id(reading_number: Column, seed: int) -> Column:
    """Derive an event id from a reading number. Republishing with the same seed produces the same id."""
    return uuid5(concat(lit(f"sensor-event-{seed}-"), reading_number.cast("string")))


def changelog_key() -> Column:
    """Build the ``sensor_id|window_start`` key shared by all versions of a window's result."""
    return concat("sensor_id", lit("|"), "window_start")
