"""Cross-calibration of sensors without a reference thermometer.

Each hourly mean is modelled as the room's true temperature in that hour plus a constant sensor bias. Both are fitted
by least squares with an L2 penalty on the biases. Eliminating the room temperatures leaves the linear system

    bias + misfit(bias) = misfit(mean)

where ``misfit(v)`` sums, over a sensor's hours, the signed deviation of ``v`` from its average in that room and hour.
The system is solved by the conjugate gradient method, implemented with joins. It is diagonally dominant with a margin
of exactly 1 in every row, so the error in any bias is bounded by the largest absolute residual.

Only the right-hand side needs the means. The iterations need just the hours in which a sensor was in a room, so they
shuffle one bitmask of hours per room, day and sensor. There is no pairwise sensor join, so rooms may be of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    floor,
    lit,
    pmod,
    unix_seconds,
    when,
)

from dewline.functions.columns import aggregate_for_skew_join
from dewline.functions.times import DAY_S, HOUR_S
from dewline.operators.readings import room_hourly_means
from dewline.sources.storage import materialize, staged

_ROOM_DAY_KEY = ["location_name", "day"]
_HOURS = range(DAY_S // HOUR_S)


def fit_biases(
    readings: DataFrame, tolerance_c: float = 1e-4, max_steps: int = 2000
) -> DataFrame:
    """Return each sensor's count of hourly means and its bias, within ``tolerance_c`` of the exact solution.

    The solver state has one row per sensor. Each iteration stages the new state, releases the previous one, and
    collects a few aggregates to the driver. Raises ``ArithmeticError`` if it does not converge within ``max_steps``.
    """
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    # Without preconditioning, a sensor that appears in very many rooms slows convergence.
    preconditioner = 1 / (col("hourly_means") + 1)
    products = (
        direction * matvec,
        residual * residual * preconditioner,
        residual * matvec * preconditioner,
        matvec * matvec * preconditioner,
    )
    means = [col(f"mean_{hour}") for hour in _HOURS]
    directions = [
        when(col("hours").bitwiseAND(1 << hour) != 0, direction) for hour in _HOURS
    ]
    mean_count = F.sum(bit_count("hours")).alias("hourly_means")
    compute_rhs = _make_residual_transform(means, mean_count)
    compute_direction_misfit = _make_residual_transform(directions)

    with staged(
        _pivot_hourly_means(room_hourly_means(readings))
    ) as sensor_days, ExitStack() as staged_tables:
        state = compute_rhs(sensor_days).withColumnRenamed("misfit", "residual")
        state = state.withColumns(
            {"bias_c": lit(0.0), "direction": residual * preconditioner}
        )
        for _ in range(max_steps):
            direction_misfit = compute_direction_misfit(
                sensor_days.join(state.select("sensor_id", "direction"), "sensor_id")
            )
            state_with_matvec = (
                state.join(direction_misfit, "sensor_id")
                .withColumn("image", direction + col("misfit"))
                .drop("misfit")
            )
            with staged_tables.pop_all():
                state = staged_tables.enter_context(staged(state_with_matvec))
            stats = state.agg(F.max(F.abs(residual)), *map(F.sum, products)).first()
            max_residual, curvature, residual_norm_sq, cross_term, matvec_norm_sq = (
                stats
            )
            if max_residual is None or max_residual <= tolerance_c:
                return materialize(state.select("sensor_id", "hourly_means", "bias_c"))
            step_size = residual_norm_sq / curvature
            next_residual_norm_sq = (
                residual_norm_sq
                - 2 * step_size * cross_term
                + step_size * step_size * matvec_norm_sq
            )
            updates = {
                "bias_c": col("bias_c") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
            next_direction = (
                residual * preconditioner
                + next_residual_norm_sq / residual_norm_sq * direction
            )
            state = state.withColumns(updates).withColumn("direction", next_direction)
    raise ArithmeticError(f"the biases did not settle within {max_steps} steps")


def _pivot_hourly_means(means: DataFrame) -> DataFrame:
    """Pivot to ``mean_0`` to ``mean_23`` per room, UTC day and sensor, with an ``hours`` bitmask of the non-null means."""
    epoch_seconds = unix_seconds("hour_start")
    hour_col = col("hour")
    with_day_hour = means.withColumns(
        {
            "day": floor(epoch_seconds / DAY_S),
            "hour": (pmod(epoch_seconds, DAY_S) / HOUR_S).cast("int"),
        }
    )
    return with_day_hour.groupBy(*_ROOM_DAY_KEY, "sensor_id").agg(
        bit_or(expr("shiftleft(1, hour)")).alias("hours"),
        *[
            F.max(when(hour_col == hour, col("mean_c"))).alias(f"mean_{hour}")
            for hour in _HOURS
        ],
    )


def _make_residual_transform(
    hourly_values: Sequence[Column], *extra_aggs: Column
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that aggregates sensor-day rows into each sensor's ``misfit``.

    ``hourly_values`` has one column per hour, null where the sensor was absent.
    """
    room_means = [avg(hourly_values[hour]).alias(f"level_{hour}") for hour in _HOURS]
    misfit = F.sum(
        sum(
            coalesce(hourly_values[hour] - col(f"level_{hour}"), lit(0.0))
            for hour in _HOURS
        )
    )

    def compute_misfit(sensor_days: DataFrame) -> DataFrame:
        with_room_means = sensor_days.join(
            aggregate_for_skew_join(sensor_days, _ROOM_DAY_KEY, *room_means),
            _ROOM_DAY_KEY,
        )
        return with_room_means.groupBy("sensor_id").agg(
            misfit.alias("misfit"), *extra_aggs
        )

    return compute_misfit
