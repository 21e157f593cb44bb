"""The daily dashboard refresh: every valid preset of the four analyses, written as result tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basket.operators import presets as preset_ops

RESULT_TABLES = {
    "abc_xyz": preset_ops.preset_abc_xyz,
    "rfm": preset_ops.preset_rfm,
    "cohort_ltv": preset_ops.preset_cohort_ltv,
    "cohort_activity": preset_ops.preset_cohort_activity,
}


def dashboard_refresh(spark: SparkSession, purchases: DataFrame, presets: DataFrame, results_dir: str) -> DataFrame:
    """Run all valid presets of all four analyses on ``purchases`` and write one table per analysis.

    Each result table (``<results_dir>/<analysis>``) is replaced as a whole,
    so the dashboard never mixes two refreshes.  Run it after the day's
    load has finished (see :func:`basket.plans.loads.daily_load`).  Returns
    one row per preset: preset_id, analysis (normalised), valid and
    result_rows (rows the preset contributed; 0 when invalid).
    """
    counts = []
    for analysis, run in RESULT_TABLES.items():
        path = os.path.join(results_dir, analysis)
        run(purchases, presets).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        counts.append(written.groupBy("preset_id").agg(F.count(F.lit(1)).alias("result_rows")))
    per_preset = counts[0]
    for more in counts[1:]:
        per_preset = per_preset.unionByName(more)
    checked = preset_ops.preset_validation(presets)
    out = checked.join(per_preset, "preset_id", "left")
    return out.select(
        "preset_id",
        "analysis",
        "valid",
        F.when(F.col("valid"), F.coalesce(F.col("result_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
            "result_rows"
        ),
    )
