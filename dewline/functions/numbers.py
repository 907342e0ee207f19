"""Helpers for parsing and rounding measurements."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    format_number,
    lit,
    regexp_replace,
    replace,
    rint,
    when,
)

from dewline.functions.columns import to_column

# Spark's built-in cast is too permissive: it also accepts "1f", "1d" and hexadecimal.
_NUMERIC_TEXT = (
    r"(?i)\A\p{IsWhite_Space}*+"
    r"(?:([+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|infinity|inf))|[+-]?(nan))"
    r"\p{IsWhite_Space}*+\z"
)


def parse_number(text: Column) -> Column:
    """Parse a decimal, ``nan``, ``inf`` or ``infinity``, ignoring surrounding whitespace. Return null if invalid."""
    return when(
        text.rlike(_NUMERIC_TEXT),
        regexp_replace(text, _NUMERIC_TEXT, "$1$2").try_cast("double"),
    )


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(to_column(value)) < math.inf


def all_finite(*column_names: str) -> Column:
    """Check that all the given columns satisfy ``is_finite``."""
    return reduce(operator.and_, map(is_finite, column_names))


def round_hundredths(value: Column) -> Column:
    """Round half to even at two decimals using the double's exact value, so 2.675 becomes 2.67.

    ``round`` and ``bround`` use the decimal string representation instead. Scaling handles everything except
    apparent ties and very large values, which fall back to the exact but slow ``format_number``.
    """
    scaled = value * 100
    is_unambiguous = (F.abs(scaled - rint(scaled)) < 0.5) & (F.abs(scaled) < 2.0**52)
    exact_rounded = replace(format_number(value, 2), lit(",")).try_cast("double")
    return (
        when(is_unambiguous, rint(scaled) / 100)
        .when(is_finite(value), exact_rounded)
        .otherwise(value)
    )


def split_thousandths(value: Column | str) -> tuple[Column, Column]:
    """Split a finite value of moderate magnitude into integer thousandths, which sum exactly, and a remainder."""
    thousandths = rint(to_column(value) * 1000)
    return thousandths.try_cast("bigint"), to_column(value) - thousandths / 1000


def deterministic_mean(value: Column | str) -> Column:
    """Compute a mean that is independent of row order for in-range readings with up to three decimals."""
    thousandths, remainder = split_thousandths(value)
    return avg(thousandths) / 1000 + avg(remainder)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
