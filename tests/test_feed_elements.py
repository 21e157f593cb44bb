"""Feed answers with elements that aren't records, and values with stray characters."""

import datetime as dt
import json

from pyspark.sql import functions as F

from basket.functions.parse import parse_int
from basket.operators import feed
from basket.schema import FETCH_SCHEMA

# Made-up answers; only the structure matters.
RECORD = '{"client_id": 5, "price_per_item": 10.5}'


def fetches(spark, bodies):
    at = dt.datetime(2025, 1, 2, 7)
    return spark.createDataFrame([(i, dt.date(2025, 1, 1), i, at, 200, 10, body) for i, body in enumerate(bodies, 1)], FETCH_SCHEMA)


def test_every_kind_of_element_gives_a_row(spark):
    elements = ["null", '""', "7", json.dumps(RECORD), "[1, [2]]", RECORD]
    bodies = ["[" + ", ".join(elements) + "]", f"[null, {RECORD}]"]
    rows = feed.decode_feed(fetches(spark, bodies)).orderBy("page", "line_no").select("page", "line_no", "client_id").collect()
    assert [tuple(r) for r in rows] == [*[(1, i, None) for i in range(5)], (1, 5, "5"), (2, 0, None), (2, 1, "5")]
    drift = feed.feed_schema_check(fetches(spark, bodies[:1])).where("field = 'client_id'").collect()
    assert drift == []  # the only object has the field


def test_text_after_the_array_makes_an_answer_unusable(spark):
    bodies = ["[]", " [1] ", "[]<html>", "[] []", "[], []", "{}", "[1", ""]
    usable = feed.with_usability(fetches(spark, bodies)).orderBy("page").select("usable").collect()
    assert [r.usable for r in usable] == [True, True, False, False, False, False, False, False]


def test_line_end_is_no_part_of_a_number(spark):
    values = spark.createDataFrame([(" 7 ",), ("7\n",)], "text string").select(parse_int(F.col("text")).alias("n")).collect()
    assert [r.n for r in values] == [7, None]
