"""Tumbling event-time windows and their allowed lateness policy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from dewline.functions.columns import to_column
from dewline.functions.times import add_seconds, floor_time

WINDOW_KEY = ("sensor_id", "window_start")


@dataclass(frozen=True)
class WindowPolicy:
    """Epoch-aligned ``[start, end)`` windows that accept late events for ``lateness_s`` after they end.

    Methods that classify a row require its ``window_start`` column. Their reference time defaults to the
    broker append time, which is unaffected by sensor clock errors.
    """

    window_s: int = 60
    lateness_s: int = 60

    def __post_init__(self) -> None:
        if self.window_s <= 0 or self.lateness_s < 0:
            raise ValueError(
                "the window must be positive and the allowed lateness not negative"
            )

    def assign(self, events: DataFrame, time_col: str = "event_time") -> DataFrame:
        """Add the ``window_start`` column."""
        return events.withColumn("window_start", floor_time(time_col, self.window_s))

    def end(self) -> Column:
        return add_seconds("window_start", self.window_s)

    def expiry(self) -> Column:
        """Return the timestamp at which the window stops accepting events."""
        return add_seconds("window_start", self.window_s + self.lateness_s)

    def expired(self, as_of: Column | str = "appended_at") -> Column:
        """Return whether the window has expired at ``as_of``, or false if ``as_of`` is null."""
        return coalesce(to_column(as_of) >= self.expiry(), lit(False))

    def lateness_class(self, as_of: Column | str = "appended_at") -> Column:
        """Classify each row as ``on_time``, ``late`` or ``expired``."""
        return (
            when(self.expired(as_of), "expired")
            .when(to_column(as_of) >= self.end(), "late")
            .otherwise("on_time")
        )


DEFAULT_POLICY = WindowPolicy()
