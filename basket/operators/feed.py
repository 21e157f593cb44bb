"""The purchase feed: choose answers, decode records, check them against the table rules.

The feed is read one day (and page) at a time over HTTP; every request and
its raw answer is kept in a fetch log (:data:`basket.schema.FETCH_SCHEMA`).
A page can be requested several times - after a failure, a cut-off body, or
days later to pick up late records - so loading starts by choosing, for every
(day, page), the latest usable answer.  Usable means status 200 and a body
that is a JSON array (``[]`` included).

Records are decoded with every field as text, so a bad value rejects only
its own record, then cast to the table's types (NULL where a value does not
convert) and checked against the table's rules.  A record breaking any rule
goes to the quarantine with its raw values and the list of rules; the rest
become fact rows with an id that depends only on (day, page, position), so
reloading the same answers reproduces the same ids.

All steps are column expressions and aggregations: one pass over the fetch
log chooses answers, a second decodes only the chosen bodies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basket.functions.dates import DateLike, as_date, local_timestamp
from basket.functions.parse import assemble_timestamp, parse_int, parse_money, trim_trailing_spaces
from basket.schema import FACT_COLUMNS, RAW_FIELDS, RAW_RECORD_SCHEMA
from basket.sources.tables import spread, spread_for_growth

ELEMENTS_AS_TEXT = T.ArrayType(T.StringType())
RECORDS_AS_TEXT = T.ArrayType(RAW_RECORD_SCHEMA)

# Rule names, in the order a record's violations are listed.
RULES = (
    "bad_client_id",
    "bad_product_id",
    "bad_quantity",
    "bad_price",
    "bad_total",
    "bad_purchase_datetime",
    "bad_discount",
    "bad_gender",
    "quantity_not_positive",
    "negative_price",
    "negative_discount",
    "negative_total",
    "discount_above_price",
    "total_mismatch",
)

RECORD_KEY = ("source_date", "page", "fetch_id", "line_no")
TYPED_COLUMNS = (
    "client_id",
    "gender",
    "product_id",
    "quantity",
    "price_per_item",
    "discount_per_item",
    "total_price",
    "purchase_datetime",
)

# Bit layout of a feed record id: days since 1970 (16 bits), page (22), position (25).
ID_PAGE_BITS = 22
ID_LINE_BITS = 25


def with_usability(fetches: DataFrame) -> DataFrame:
    """Add ``records`` (array length of a usable answer, else NULL) and ``usable``.

    ``json_array_length`` counts the elements without building them and is
    NULL for truncated bodies and HTML error pages. It stops at the array's
    end, so the body must also be the only element of an array around it:
    text after the array makes an answer unusable too.
    """
    alone = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    records = F.when((F.col("http_status") == 200) & alone, F.json_array_length("body"))
    return fetches.withColumn("records", records.cast("bigint")).withColumn("usable", F.col("records").isNotNull())


def page_outcomes(fetches: DataFrame) -> DataFrame:
    """One row per requested (source_date, page): attempts, failures and the chosen answer.

    The chosen answer is the usable one with the latest requested_at, ties
    to the larger fetch_id; ``chosen`` is NULL when no request was usable.
    """
    checked = with_usability(spread(fetches, "source_date", "page"))
    candidate = F.when(
        F.col("usable"), F.struct("requested_at", "fetch_id", "records")
    )
    return checked.groupBy("source_date", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("usable")).alias("failed"),
        F.count_if(F.col("usable")).alias("usable_answers"),
        F.max(candidate).alias("chosen"),
        F.min(candidate).alias("first"),
    )


def feed_answers(fetches: DataFrame) -> DataFrame:
    """The answer to load for every (source_date, page) that has a usable one.

    Columns: source_date, page, fetch_id, requested_at, records, attempts.
    """
    return answers_from_pages(page_outcomes(fetches))


def answers_from_pages(pages: DataFrame) -> DataFrame:
    """:func:`feed_answers` from the rows of :func:`page_outcomes`."""
    return pages.where(F.col("chosen").isNotNull()).select(
        "source_date",
        "page",
        F.col("chosen.fetch_id").alias("fetch_id"),
        F.col("chosen.requested_at").alias("requested_at"),
        F.col("chosen.records").alias("records"),
        F.col("attempts").cast("bigint").alias("attempts"),
    )


def chosen_bodies(fetches: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """Rows of the fetch log whose answer was chosen (a semi join on fetch_id)."""
    answers = feed_answers(fetches) if answers is None else answers
    return fetches.join(answers.select("fetch_id"), "fetch_id", "left_semi")


def _objects(body: Column) -> Column:
    """The elements of a JSON array as text, NULL for those that aren't objects."""
    elements = F.from_json(body, "array<variant>")
    return F.transform(elements, lambda e: F.when(F.schema_of_variant(e).startswith("OBJECT"), F.to_json(e)))


def _decoded_records(body: Column) -> Column:
    """The records of a JSON array body, each as a struct of the nine text fields.

    The one-pass struct decoding yields NULL for the whole body when some
    element is not an object; only such bodies are decoded element by
    element, where a non-object element gives nine NULL fields.
    """
    nothing = F.from_json(F.lit("{}"), RAW_RECORD_SCHEMA)
    whole = F.transform(F.from_json(body, RECORDS_AS_TEXT), lambda e: F.coalesce(e, nothing))
    per_element = F.transform(_objects(body), lambda e: F.coalesce(F.from_json(e, RAW_RECORD_SCHEMA), nothing))
    return F.coalesce(whole, per_element)


def decode_feed(fetches: DataFrame, answers: DataFrame | None = None, records: int | None = None) -> DataFrame:
    """One raw row per record of every chosen answer, all nine fields as text.

    Columns: source_date, page, fetch_id, line_no (0-based position), then
    the nine declared fields.  JSON numbers keep a text that denotes the
    number (e.g. 10.50 may read 10.5); nested values keep their JSON text;
    undeclared fields are ignored.  A chosen body that does not decode fails
    the job, naming the fetch.  ``records``, the number of rows if the caller
    knows it, sizes the tasks.
    """
    bodies = chosen_bodies(fetches, answers)
    # Decoding is the CPU-heavy step: spread the chosen pages over all cores
    # when the fetch log's own layout does not.  Looking at that layout runs the
    # joins before it, which a known number of records spares.
    page = ["source_date", "page"]
    bodies = spread(bodies, *page) if records is None else spread_for_growth(bodies, records, *page)
    # A body that does not decode yields one NULL element; the check after the
    # explode fails the job on it.  The check is a projection, so the optimizer
    # never evaluates it on rows that the semi join drops.
    marker = F.array(F.lit(None).cast(RAW_RECORD_SCHEMA))
    # Exploding the expression itself, not a column that holds it: for a column
    # Spark adds a filter on its size, which decodes every answer once more.
    records_of_body = F.coalesce(_decoded_records(F.col("body")), marker)
    exploded = bodies.select(
        "source_date", "page", "fetch_id", F.posexplode(records_of_body).alias("line_no", "_record")
    )
    failure = F.concat(F.lit("cannot decode chosen feed answer fetch_id="), F.col("fetch_id").cast("string"))
    exploded = exploded.withColumn(
        "_record", F.when(F.col("_record").isNull(), F.raise_error(failure).cast(RAW_RECORD_SCHEMA)).otherwise(F.col("_record"))
    )
    return exploded.select(
        "source_date",
        "page",
        "fetch_id",
        F.col("line_no").cast("int").alias("line_no"),
        *[F.col("_record").getField(name).alias(name) for name in RAW_FIELDS],
    )


def typed_columns() -> dict[str, Column]:
    """Typed fact columns computed from the raw text fields of a decoded record."""
    return {
        "client_id": parse_int(F.col("client_id")),
        "gender": trim_trailing_spaces(F.col("gender")),
        "product_id": parse_int(F.col("product_id")),
        "quantity": parse_int(F.col("quantity")),
        "price_per_item": parse_money(F.col("price_per_item")),
        "discount_per_item": parse_money(F.col("discount_per_item")),
        "total_price": parse_money(F.col("total_price")),
        "purchase_datetime": assemble_timestamp(
            F.col("purchase_datetime"), F.col("purchase_time_as_seconds_from_midnight")
        ),
    }


def typed_records(decoded: DataFrame) -> DataFrame:
    """Decoded records cast to the fact table's types (NULL where a value does not convert)."""
    typed = typed_columns()
    return decoded.select(*RECORD_KEY, *[expr.alias(name) for name, expr in typed.items()])


def violations(raw_discount: Column, typed: dict[str, Column]) -> Column:
    """The rules a record breaks, in :data:`RULES` order (an empty array when none).

    Range and consistency rules only judge non-NULL values, as SQL CHECK
    constraints do; a NULL discount therefore passes the discount rules.
    """
    client, product, quantity = typed["client_id"], typed["product_id"], typed["quantity"]
    price, discount, total = typed["price_per_item"], typed["discount_per_item"], typed["total_price"]
    when_time = typed["purchase_datetime"]
    gender = typed["gender"]
    checks = [
        ("bad_client_id", client.isNull()),
        ("bad_product_id", product.isNull()),
        ("bad_quantity", quantity.isNull()),
        ("bad_price", price.isNull()),
        ("bad_total", total.isNull()),
        ("bad_purchase_datetime", when_time.isNull()),
        ("bad_discount", raw_discount.isNotNull() & discount.isNull()),
        ("bad_gender", F.coalesce(F.length(gender) > 1, F.lit(False))),
        ("quantity_not_positive", F.coalesce(quantity <= 0, F.lit(False))),
        ("negative_price", F.coalesce(price < 0, F.lit(False))),
        ("negative_discount", F.coalesce(discount < 0, F.lit(False))),
        ("negative_total", F.coalesce(total < 0, F.lit(False))),
        ("discount_above_price", F.coalesce(discount > price, F.lit(False))),
        ("total_mismatch", F.coalesce(total != (price - discount) * quantity, F.lit(False))),
    ]
    assert tuple(name for name, _ in checks) == RULES
    # As text first: array functions with a lambda, array_compact among them, are interpreted for every record.
    broken = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.when(broken == "", F.array().cast("array<string>")).otherwise(F.split(broken, ","))


def check_records(decoded: DataFrame) -> DataFrame:
    """Decoded records with their typed values (prefixed ``t_``) and ``violations``.

    Projections only: nothing is shuffled.  The rules judge the typed columns,
    so each value is converted once.  This is the shared input of the
    accepted rows, the quarantine and the audit.
    """
    typed = decoded.select(*decoded.columns, *[expr.alias(f"t_{name}") for name, expr in typed_columns().items()])
    values = {name: F.col(f"t_{name}") for name in TYPED_COLUMNS}
    return typed.withColumn("violations", violations(F.col("discount_per_item"), values))


def record_violations(checked: DataFrame) -> DataFrame:
    """fetch_id, line_no and the violated rules of every decoded record."""
    return checked.select("fetch_id", "line_no", "violations")


def record_id(source_date: Column, page: Column, line_no: Column) -> Column:
    """Fact row id from the record's day, page and position: stable across reloads, unique.

    Days since 1970 fill the high 16 bits, the page the next 22 and the
    position the low 25; values outside those ranges fail the job rather
    than risk a collision.
    """
    day = F.unix_date(source_date).cast("bigint")
    ok = (
        day.between(0, (1 << 16) - 1)
        & page.between(0, (1 << ID_PAGE_BITS) - 1)
        & line_no.between(0, (1 << ID_LINE_BITS) - 1)
    )
    packed = F.shiftleft(day, ID_PAGE_BITS + ID_LINE_BITS) + F.shiftleft(page.cast("bigint"), ID_LINE_BITS) + line_no.cast(
        "bigint"
    )
    return F.when(ok, packed).otherwise(
        F.raise_error(F.lit("feed record outside the id range (day, page or position)")).cast("bigint")
    )


def accepted_records(checked: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Records without violations as fact rows: id, the typed columns, created_at, source_date."""
    ok = checked.where(F.size("violations") == 0)
    return ok.select(
        record_id(F.col("source_date"), F.col("page"), F.col("line_no")).alias("id"),
        *[F.col(f"t_{name}").alias(name) for name in TYPED_COLUMNS],
        local_timestamp(loaded_at).alias("created_at"),
        "source_date",
    ).select(*FACT_COLUMNS, "source_date")


def rejected_records(checked: DataFrame) -> DataFrame:
    """Quarantine rows: the record key, the nine raw text fields and the violated rules."""
    bad = checked.where(F.size("violations") > 0)
    return bad.select(*RECORD_KEY, *RAW_FIELDS, "violations")


def date_spine(spark_df: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """One row per day in ``[start, end)`` (end exclusive; empty when start >= end)."""
    lo, hi = as_date(start), as_date(end)
    spark = spark_df.sparkSession
    if lo >= hi:
        return spark.range(0).select(F.lit(lo).alias("source_date")).limit(0)
    days = F.sequence(F.lit(lo), F.lit(hi - dt.timedelta(days=1)))
    return spark.range(1).select(F.explode(days).alias("source_date"))


def in_days(df: DataFrame, start: DateLike, end: DateLike, col: str = "source_date") -> DataFrame:
    """Rows whose ``col`` lies in ``[start, end)``."""
    return df.where((F.col(col) >= F.lit(as_date(start))) & (F.col(col) < F.lit(as_date(end))))


def day_outcomes(fetches: DataFrame) -> DataFrame:
    """Per requested day: requests, failed requests, pages with and without an answer."""
    return day_outcomes_from_pages(page_outcomes(fetches))


def day_outcomes_from_pages(pages: DataFrame) -> DataFrame:
    """:func:`day_outcomes` from the rows of :func:`page_outcomes`."""
    return pages.groupBy("source_date").agg(
        F.sum("attempts").cast("bigint").alias("requests"),
        F.sum("failed").cast("bigint").alias("failed_requests"),
        F.count_if(F.col("chosen").isNotNull()).alias("pages"),
        F.count_if(F.col("chosen").isNull()).alias("pages_without_answer"),
    )


def record_outcomes(checked: DataFrame) -> DataFrame:
    """Per requested day: records fetched, accepted, rejected and accepted-but-late."""
    ok = F.size("violations") == 0
    return checked.groupBy("source_date").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok & (F.to_date("t_purchase_datetime") != F.col("source_date"))).alias("late"),
    )


AUDIT_COUNTS = ("requests", "failed_requests", "pages", "pages_without_answer", "fetched", "accepted", "rejected", "late")


def audit_from(days: DataFrame, requests: DataFrame, records: DataFrame) -> DataFrame:
    """Join the per-day counts onto a set of days, zero where nothing applies."""
    joined = days.join(requests, "source_date", "left").join(records, "source_date", "left")
    return joined.select(
        "source_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in AUDIT_COUNTS]
    )


def load_audit(fetches: DataFrame, checked: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Outcome of loading every day of ``[start, end)``, including days never requested."""
    fetches = in_days(fetches, start, end)
    checked = in_days(checked, start, end)
    return audit_from(date_spine(fetches, start, end), day_outcomes(fetches), record_outcomes(checked))


def missing_feed_days(fetches: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Days of ``[start, end)`` to request again: no request at all, or a page with no usable answer."""
    fetches = in_days(fetches, start, end)
    per_day = day_outcomes(fetches)
    out = date_spine(fetches, start, end).join(per_day, "source_date", "left")
    out = out.where(F.col("requests").isNull() | (F.col("pages_without_answer") > 0))
    return out.select(
        "source_date",
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.col("pages_without_answer"), F.lit(0)).cast("bigint").alias("pages_without_answer"),
    )


def feed_schema_check(fetches: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """Schema drift in the chosen answers: undeclared fields sent, declared fields left out.

    One row per (answer, field): kind 'undeclared' with the number of
    object elements having the field, or kind 'missing' with the number of
    object elements lacking it.  A field present with value null is present.
    """
    bodies = chosen_bodies(fetches, answers)
    elements = bodies.select(
        "fetch_id", "source_date", "page", F.explode(_objects(F.col("body"))).alias("_el")
    )
    keyed = elements.select(
        "fetch_id", "source_date", "page", F.array_distinct(F.json_object_keys("_el")).alias("_keys")
    ).where(F.col("_keys").isNotNull())
    declared = F.array(*[F.lit(n) for n in RAW_FIELDS])
    undeclared = (
        keyed.select("fetch_id", "source_date", "page", F.explode(F.array_except("_keys", declared)).alias("field"))
        .groupBy("fetch_id", "source_date", "page", "field")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("kind", F.lit("undeclared"))
    )
    lacking = keyed.groupBy("fetch_id", "source_date", "page").agg(
        *[F.count_if(~F.array_contains("_keys", n)).alias(n) for n in RAW_FIELDS]
    )
    missing = (
        lacking.select(
            "fetch_id",
            "source_date",
            "page",
            F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("records")) for n in RAW_FIELDS])).alias(
                "_m"
            ),
        )
        .select("fetch_id", "source_date", "page", "_m.field", "_m.records")
        .where(F.col("records") > 0)
        .withColumn("kind", F.lit("missing"))
    )
    cols = ["fetch_id", "source_date", "page", "field", "kind", "records"]
    return undeclared.select(*cols).unionByName(missing.select(*cols)).withColumn(
        "records", F.col("records").cast("bigint")
    )


def late_records(accepted: DataFrame) -> DataFrame:
    """Accepted records whose purchase date differs from the day they were requested for."""
    dated = accepted.withColumn("purchase_date", F.to_date("purchase_datetime"))
    late = dated.where(F.col("purchase_date") != F.col("source_date"))
    return late.groupBy("source_date", "purchase_date").agg(F.count(F.lit(1)).alias("records")).select(
        "source_date",
        "purchase_date",
        F.datediff("source_date", "purchase_date").cast("int").alias("days_late"),
        "records",
    )


def _canonical_elements(body: Column) -> Column:
    """Elements of a JSON array as canonical JSON text (sorted keys, no spacing)."""
    as_variant = F.try_variant_get(F.try_parse_json(body), "$", "array<variant>")
    canonical = F.transform(as_variant, lambda e: F.to_json(e))
    return F.coalesce(canonical, F.from_json(body, ELEMENTS_AS_TEXT))


def refetch_changes(fetches: DataFrame) -> DataFrame:
    """For pages answered usably more than once: how the chosen answer differs from the first.

    Elements are compared as JSON values (field order and spacing ignored),
    as multisets: ``added`` counts elements of the chosen answer beyond
    those of the first, ``removed`` the reverse.  Element counts are
    aggregated per (page, element), never paired.
    """
    pages = page_outcomes(fetches).where(F.col("usable_answers") >= 2)
    pairs = pages.select(
        "source_date",
        "page",
        F.col("first.fetch_id").alias("first_fetch_id"),
        F.col("chosen.fetch_id").alias("chosen_fetch_id"),
        F.col("first.records").alias("first_records"),
        F.col("chosen.records").alias("chosen_records"),
    )
    sides = pairs.select(
        "source_date", "page", F.explode(F.array(
            F.struct(F.col("first_fetch_id").alias("fetch_id"), F.lit(1).alias("side")),
            F.struct(F.col("chosen_fetch_id").alias("fetch_id"), F.lit(2).alias("side")),
        )).alias("_s")
    ).select("source_date", "page", "_s.fetch_id", "_s.side")
    bodies = fetches.select("fetch_id", "body").join(sides, "fetch_id")
    elements = bodies.select(
        "source_date", "page", "side", F.explode(_canonical_elements(F.col("body"))).alias("_el")
    )
    counts = elements.groupBy("source_date", "page", "_el").agg(
        F.count_if(F.col("side") == 1).alias("_in_first"), F.count_if(F.col("side") == 2).alias("_in_chosen")
    )
    diff = counts.groupBy("source_date", "page").agg(
        F.sum(F.greatest(F.col("_in_chosen") - F.col("_in_first"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("_in_first") - F.col("_in_chosen"), F.lit(0))).alias("removed"),
    )
    out = pairs.join(diff, ["source_date", "page"], "left")
    return out.select(
        "source_date",
        "page",
        "first_fetch_id",
        "chosen_fetch_id",
        F.col("first_records").cast("bigint").alias("first_records"),
        F.col("chosen_records").cast("bigint").alias("chosen_records"),
        F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("added"),
        F.coalesce(F.col("removed"), F.lit(0)).cast("bigint").alias("removed"),
    )


__all__ = [
    "accepted_records",
    "check_records",
    "decode_feed",
    "feed_answers",
    "feed_schema_check",
    "late_records",
    "load_audit",
    "missing_feed_days",
    "record_violations",
    "refetch_changes",
    "rejected_records",
    "typed_records",
]
