"""The feed data source, read through its file transport, feeds the loads unchanged."""

import datetime as dt
import json
import os
import tempfile

from basket.operators import feed
from basket.plans import loads

# Made-up feed answers for three days: one normal day, one paged day, one day with no answer.
ANSWER = {
    "client_id": 1,
    "gender": "F",
    "product_id": 7,
    "quantity": 2,
    "price_per_item": 10,
    "discount_per_item": 1,
    "total_price": 18,
    "purchase_datetime": "2025-01-01",
    "purchase_time_as_seconds_from_midnight": 3661,
}


def write_answers(folder):
    with open(os.path.join(folder, "2025-01-01.json"), "w") as f:
        json.dump([ANSWER, ANSWER], f)
    with open(os.path.join(folder, "2025-01-01-2.json"), "w") as f:
        f.write("[]")
    day2 = dict(ANSWER, purchase_datetime="2025-01-02")
    with open(os.path.join(folder, "2025-01-02.json"), "w") as f:
        json.dump([day2], f)
    with open(os.path.join(folder, "2025-01-02-2.json"), "w") as f:
        json.dump([day2, day2], f)
    with open(os.path.join(folder, "2025-01-02-3.json"), "w") as f:
        f.write("[]")


def test_update_command_fetches_and_loads(spark):
    from basket.__main__ import main

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_answers(folder)
    landing, warehouse = os.path.join(folder, "landing"), os.path.join(folder, "wh")
    command = ["update", "--url", f"file://{folder}", "--start", "2025-01-01", "--end", "2025-01-04", "--paged"]
    for _ in range(2):  # a second run changes nothing
        assert main([*command, "--landing", landing, "--warehouse", warehouse]) == 0
        loaded = loads.read_loaded(spark, warehouse)
        assert {r.source_date: r["count"] for r in loaded.groupBy("source_date").count().collect()} == {
            dt.date(2025, 1, 1): 2,
            dt.date(2025, 1, 2): 3,
        }
