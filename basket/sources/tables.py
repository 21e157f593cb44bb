"""Readers for the tables the jobs consume, each with its declared schema."""

from __future__ import annotations

import math
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basket.schema import FACT_COLUMNS, FACT_SCHEMA, FETCH_SCHEMA, PRESET_SCHEMA
from basket.sources.warehouse import SMALL_TASK_ROWS


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """The purchase fact table, read with its declared schema (:data:`basket.schema.FACT_SCHEMA`).

    Only the columns a query uses are read: Catalyst prunes the rest and
    pushes date filters into the Parquet scan.
    """
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def read_fetches(spark: SparkSession, path: str) -> DataFrame:
    """The feed's fetch log, read with its declared schema (no inference).

    ``path`` may be one file or a landing folder holding one sub-folder per
    fetch run; files are looked up recursively (the log is not partitioned).
    """
    return spark.read.schema(FETCH_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def read_presets(spark: SparkSession, path: str) -> DataFrame:
    """Dashboard presets, read with their declared schema."""
    return spark.read.schema(PRESET_SCHEMA).parquet(path)


def with_purchase_day(df: DataFrame) -> DataFrame:
    """Add ``purchase_date``, the calendar date of ``purchase_datetime``."""
    return df.withColumn("purchase_date", F.to_date("purchase_datetime"))


#: Rows of one task whose steps multiply them, e.g. by the periods that a day belongs to.
ROWS_PER_TASK = 200_000


def spread_for_growth(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Hash-partition ``df``, of up to ``rows`` rows, on ``cols`` before a step that multiplies its rows.

    Spark sizes shuffled partitions by their bytes before that step, so a task
    could end with many times what it read. Here tasks grow in number with the
    rows, not in size. Later groupings that include ``cols`` need no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(cores, math.ceil(rows / SMALL_TASK_ROWS)), math.ceil(rows / ROWS_PER_TASK), 1)
    if tasks > cores:  # as many for every core, so that none waits for the last few
        tasks = cores * math.ceil(tasks / cores)
    return df.repartition(tasks, *cols)


def sums_by_day(purchases: DataFrame, rows: int, keys: Sequence[str], sums: Mapping[str, Column]) -> DataFrame:
    """One row per ``keys`` and ``purchase_date`` with the aggregates ``sums`` of its purchases (up to ``rows`` in all).

    A line of few bytes takes many times the memory while it is grouped, and
    nearly every line has a day of its own key. So the lines are dealt to tasks
    by their number before they are grouped. A key with very many lines is
    spread over its days.
    """
    dated = with_purchase_day(purchases)
    return spread_for_growth(dated, rows, *keys, "purchase_date").groupBy(*keys, "purchase_date").agg(
        *[total.alias(name) for name, total in sums.items()]
    )


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` over all cores when its scan has fewer splits than cores.

    A fetch log stored as a few large files (one Parquet row group each)
    would otherwise be parsed by a few tasks; a log stored as many files
    keeps its own splits and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *cols)
