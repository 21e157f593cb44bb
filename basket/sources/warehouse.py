"""Writers for the day-partitioned tables: fact rows, quarantine and load audit.

Every table is partitioned by ``source_date``, the day the feed was asked
for (never by purchase date: a record whose seconds rolled over into the
next day must not wipe that day).  A load replaces whole days: days with
rows are overwritten through dynamic partition overwrite, and days that end
with no rows are cleared by a static ``INSERT OVERWRITE ... PARTITION`` of
an empty result, which Spark turns into removing that one partition.
Days outside the load are never touched.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "source_date"
# Outputs below this many rows are written by a single task.
SMALL_TASK_ROWS = 10_000


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_name(path: str) -> str:
    """A catalog name for the table stored at ``path`` (stable per location)."""
    return "basket_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def register_day_table(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """Declare a Parquet table at ``path`` partitioned by source_date; returns its catalog name.

    The declaration only points the catalog at the files, so it can be
    repeated by every run (and after a restart) without touching data.
    """
    name = table_name(path)
    columns = [f for f in schema.fields if f.name != PARTITION] + [schema[PARTITION]]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(T.StructType(columns))}) USING parquet "
        f"PARTITIONED BY ({PARTITION}) LOCATION '{path}' "
        "OPTIONS ('partitionOverwriteMode' 'dynamic')"
    )
    return name


def _held_days(spark: SparkSession, path: str, schema: T.StructType, days: set[dt.date]) -> list[dt.date]:
    """Those of ``days`` that have rows in the table at ``path``, found in one job."""
    if not days:
        return []
    held = spark.read.schema(schema).parquet(path).where(F.col(PARTITION).between(F.lit(min(days)), F.lit(max(days))))
    return sorted(days & {r[PARTITION] for r in held.select(PARTITION).distinct().collect()})


def replace_days(
    df: DataFrame,
    path: str,
    empty_days: Iterable[dt.date] = (),
    cluster_by: Sequence[str] = (),
    rows: int | None = None,
    rows_per_file: int = 2_000_000,
) -> None:
    """Write ``df`` into the day table at ``path``, replacing each day it holds and clearing ``empty_days``.

    Rows are range-partitioned on (source_date, *cluster_by) into about
    ``rows / rows_per_file`` tasks (up to one per core for smaller outputs,
    a single task below ``SMALL_TASK_ROWS``) before the write: each task
    holds a contiguous run of days, so small days share a task and each day
    gets few files, while a very large day is split over several tasks;
    files stay near the target size whatever the skew between days.  ``rows`` (the row count of ``df``, when the caller knows
    it) avoids a count.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c != PARTITION] + [PARTITION]
    ordered = df.select(*columns)
    name = register_day_table(spark, path, ordered.schema)
    if rows is None:
        rows = ordered.count()
    # At least one task per SMALL_TASK_ROWS rows (up to one per core), and
    # enough tasks to keep files near rows_per_file.
    cores = spark.sparkContext.defaultParallelism
    tasks = max(1, min(cores, math.ceil(rows / SMALL_TASK_ROWS)), math.ceil(rows / rows_per_file))
    keys = [PARTITION, *cluster_by]
    ordered = ordered.repartition(1) if tasks == 1 else ordered.repartitionByRange(tasks, *keys)
    ordered.sortWithinPartitions(*keys).write.insertInto(name, overwrite=True)
    typed_nulls = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in ordered.schema.fields if f.name != PARTITION
    )
    for day in _held_days(spark, path, ordered.schema, set(empty_days)):
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION} = DATE'{day.isoformat()}') "
            f"SELECT {typed_nulls} WHERE false"
        )
    spark.catalog.refreshByPath(path)


# What each column of the fact table holds (shown by DESCRIBE TABLE).
FACT_COMMENTS = {
    "id": "Row id; stable across reloads of the same feed answer",
    "client_id": "Buyer",
    "gender": "Buyer gender as sent (M/F expected, at most one character)",
    "product_id": "Product",
    "quantity": "Units bought, greater than 0",
    "price_per_item": "Unit price in roubles, 0 or more",
    "discount_per_item": "Discount per unit in roubles, between 0 and the price",
    "total_price": "Line total: (price - discount) x quantity",
    "purchase_datetime": "Time of purchase, local wall clock",
    "created_at": "Time the row was loaded",
    "source_date": "Day the feed was asked for (partition)",
}
FACT_TABLE_COMMENT = "Purchase lines of the marketplace, one row per purchased product line"


def create_purchases_table(spark: SparkSession, name: str, path: str) -> None:
    """Declare the fact table ``name`` at ``path`` with its column and table comments.

    The business rules (not null, ranges, discount and total consistency)
    are checked by the loads before rows are written, since Parquet tables
    do not enforce constraints.
    """
    from basket.plans.loads import FACT_TABLE_SCHEMA

    columns = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()} COMMENT '{FACT_COMMENTS[f.name]}'" for f in FACT_TABLE_SCHEMA.fields
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({PARTITION}) "
        f"LOCATION '{path}' COMMENT '{FACT_TABLE_COMMENT}' OPTIONS ('partitionOverwriteMode' 'dynamic')"
    )
