"""Clean and calibrate raw logger readings for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dewline.functions.columns import union_by_name
from dewline.operators.calibration import calibrate, match_inspections
from dewline.operators.series import label_reading_quality
from dewline.sources.storage import staged, store


def curate(readings: DataFrame, inspections: DataFrame, output: str) -> DataFrame:
    """Deduplicate readings, write each to ``good_readings`` or ``set_aside``, and return the union of both tables.

    Good readings are calibrated against their sensor's latest inspection that matched a good reading. The rest are
    written unchanged, with the ``quality`` assigned by ``label_reading_quality``. A rerun overwrites both tables.
    """
    is_good = col("quality") == "good"
    with staged(readings.distinct()) as distinct_df, staged(
        label_reading_quality(distinct_df)
    ) as labeled_df:
        matches = match_inspections(inspections, distinct_df).join(
            labeled_df.filter(is_good), "reading_id", "left_semi"
        )
        matched_inspections = matches.join(
            inspections.select("inspection_id", "inspected_at"), "inspection_id"
        )
        calibrated_df = store(
            calibrate(labeled_df.filter(is_good), matched_inspections),
            f"{output}/good_readings",
        )
        return union_by_name(
            calibrated_df, store(labeled_df.filter(~is_good), f"{output}/set_aside")
        )
