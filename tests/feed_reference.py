"""A plain-Python statement of the feed rules, used to check the Spark operators.

It reads the fetch log with pyarrow and applies the rules record by record;
it is meant for small tables only.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import pyarrow.parquet as pq

FIELDS = (
    "client_id",
    "gender",
    "product_id",
    "quantity",
    "price_per_item",
    "discount_per_item",
    "total_price",
    "purchase_datetime",
    "purchase_time_as_seconds_from_midnight",
)
INT_TEXT = re.compile(r"^ *[+-]?[0-9]+ *$")
NUM_TEXT = re.compile(r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$")
DATE_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
CENT = decimal.Decimal("0.01")
MONEY_LIMIT = decimal.Decimal("100000000")


def load_fetches(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse_array(body):
    if body is None:
        return None
    try:
        value = json.loads(body, parse_float=decimal.Decimal)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def usable(fetch: dict) -> bool:
    return fetch["http_status"] == 200 and parse_array(fetch["body"]) is not None


def answers(fetches: list[dict]) -> dict[tuple, dict]:
    """(source_date, page) -> chosen answer and attempts."""
    pages: dict[tuple, list[dict]] = {}
    for f in fetches:
        pages.setdefault((f["source_date"], f["page"]), []).append(f)
    out = {}
    for key, fs in pages.items():
        good = [f for f in fs if usable(f)]
        if good:
            chosen = max(good, key=lambda f: (f["requested_at"], f["fetch_id"]))
            first = min(good, key=lambda f: (f["requested_at"], f["fetch_id"]))
            out[key] = {"chosen": chosen, "first": first, "attempts": len(fs), "usable": len(good)}
    return out


def as_text(value):
    """The text a decoded field holds for a JSON value."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, decimal.Decimal)):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, default=str)


def decoded(fetches: list[dict]) -> list[dict]:
    rows = []
    for (day, page), a in answers(fetches).items():
        chosen = a["chosen"]
        for i, el in enumerate(parse_array(chosen["body"])):
            row = {"source_date": day, "page": page, "fetch_id": chosen["fetch_id"], "line_no": i}
            for name in FIELDS:
                row[name] = as_text(el.get(name)) if isinstance(el, dict) else None
            rows.append(row)
    return rows


def to_int(value, bits=32):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        n = value
    elif isinstance(value, str) and INT_TEXT.match(value):
        n = int(value.strip())
    else:
        return None
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def to_money(value):
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, (int, decimal.Decimal)):
        d = decimal.Decimal(value)
    elif isinstance(value, str) and NUM_TEXT.match(value):
        d = decimal.Decimal(value.strip())
    else:
        return None
    if not d.is_finite():
        return None
    r = d.quantize(CENT, rounding=decimal.ROUND_HALF_UP)
    return r if abs(r) < MONEY_LIMIT else None


def to_timestamp(day_text, seconds):
    if not isinstance(day_text, str) or not DATE_TEXT.match(day_text):
        return None
    try:
        day = dt.date.fromisoformat(day_text)
    except ValueError:
        return None
    s = to_int(seconds, 64)
    if s is None:
        return None
    return dt.datetime(day.year, day.month, day.day) + dt.timedelta(seconds=s)


def typed(row: dict) -> dict:
    gender = row["gender"]
    if gender is not None and not isinstance(gender, str):
        gender = str(gender)
    return {
        "client_id": to_int(row["client_id"]),
        "gender": gender.rstrip(" ") if gender is not None else None,
        "product_id": to_int(row["product_id"]),
        "quantity": to_int(row["quantity"]),
        "price_per_item": to_money(row["price_per_item"]),
        "discount_per_item": to_money(row["discount_per_item"]),
        "total_price": to_money(row["total_price"]),
        "purchase_datetime": to_timestamp(row["purchase_datetime"], row["purchase_time_as_seconds_from_midnight"]),
    }


def violations(row: dict, t: dict) -> list[str]:
    out = []
    for name, col in (
        ("bad_client_id", "client_id"),
        ("bad_product_id", "product_id"),
        ("bad_quantity", "quantity"),
        ("bad_price", "price_per_item"),
        ("bad_total", "total_price"),
        ("bad_purchase_datetime", "purchase_datetime"),
    ):
        if t[col] is None:
            out.append(name)
    if row["discount_per_item"] is not None and t["discount_per_item"] is None:
        out.append("bad_discount")
    if t["gender"] is not None and len(t["gender"]) > 1:
        out.append("bad_gender")
    q, p, d, tot = t["quantity"], t["price_per_item"], t["discount_per_item"], t["total_price"]
    if q is not None and q <= 0:
        out.append("quantity_not_positive")
    if p is not None and p < 0:
        out.append("negative_price")
    if d is not None and d < 0:
        out.append("negative_discount")
    if tot is not None and tot < 0:
        out.append("negative_total")
    if d is not None and p is not None and d > p:
        out.append("discount_above_price")
    if None not in (tot, p, d, q) and tot != (p - d) * q:
        out.append("total_mismatch")
    return out


def checked(fetches: list[dict]) -> list[dict]:
    out = []
    for row in decoded(fetches):
        t = typed(row)
        out.append({**row, "typed": t, "violations": violations(row, t)})
    return out


def audit(fetches: list[dict], start: dt.date, end: dt.date) -> dict[dt.date, dict]:
    days = {}
    d = start
    while d < end:
        days[d] = dict(requests=0, failed_requests=0, pages=0, pages_without_answer=0, fetched=0, accepted=0, rejected=0, late=0)
        d += dt.timedelta(days=1)
    pages: dict[tuple, list] = {}
    for f in fetches:
        if f["source_date"] in days:
            days[f["source_date"]]["requests"] += 1
            if not usable(f):
                days[f["source_date"]]["failed_requests"] += 1
            pages.setdefault((f["source_date"], f["page"]), []).append(f)
    for (day, _), fs in pages.items():
        if any(usable(f) for f in fs):
            days[day]["pages"] += 1
        else:
            days[day]["pages_without_answer"] += 1
    for r in checked(fetches):
        day = r["source_date"]
        if day not in days:
            continue
        days[day]["fetched"] += 1
        if r["violations"]:
            days[day]["rejected"] += 1
        else:
            days[day]["accepted"] += 1
            if r["typed"]["purchase_datetime"].date() != day:
                days[day]["late"] += 1
    return days


def schema_drift(fetches: list[dict]) -> dict[tuple, int]:
    """(fetch_id, field, kind) -> records, over the object elements of chosen answers."""
    out: dict[tuple, int] = {}
    for a in answers(fetches).values():
        fid = a["chosen"]["fetch_id"]
        for el in parse_array(a["chosen"]["body"]):
            if not isinstance(el, dict):
                continue
            for key in el:
                if key not in FIELDS:
                    out[(fid, key, "undeclared")] = out.get((fid, key, "undeclared"), 0) + 1
            for key in FIELDS:
                if key not in el:
                    out[(fid, key, "missing")] = out.get((fid, key, "missing"), 0) + 1
    return out


def _canonical(el) -> str:
    return json.dumps(el, sort_keys=True, separators=(",", ":"), default=str)


def refetch_changes(fetches: list[dict]) -> dict[tuple, tuple]:
    """(source_date, page) -> (first id, chosen id, first n, chosen n, added, removed)."""
    from collections import Counter

    out = {}
    for key, a in answers(fetches).items():
        if a["usable"] < 2:
            continue
        first, chosen = a["first"], a["chosen"]
        f = Counter(_canonical(e) for e in parse_array(first["body"]))
        c = Counter(_canonical(e) for e in parse_array(chosen["body"]))
        out[key] = (
            first["fetch_id"],
            chosen["fetch_id"],
            sum(f.values()),
            sum(c.values()),
            sum((c - f).values()),
            sum((f - c).values()),
        )
    return out


def late(fetches: list[dict]) -> dict[tuple, int]:
    """(source_date, purchase_date) -> accepted records whose purchase date is not the requested day."""
    out: dict[tuple, int] = {}
    for r in checked(fetches):
        if r["violations"]:
            continue
        day = r["typed"]["purchase_datetime"].date()
        if day != r["source_date"]:
            out[(r["source_date"], day)] = out.get((r["source_date"], day), 0) + 1
    return out
