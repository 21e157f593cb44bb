"""The audit and quarantine tables written on their own hold what the operators compute, also when written again."""

import tempfile
from collections import Counter

from basket.operators import feed
from basket.plans import loads, reports


def rows(df):
    return Counter(map(repr, df.collect()))


def test_audit_and_quarantine_are_written(spark, small):
    fetches = reports.fetches(spark, small)
    checked = feed.check_records(feed.decode_feed(fetches)).checkpoint()
    audit = feed.load_audit(fetches, checked, "2025-01-01", "2025-02-01")
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        assert rows(loads.write_audit(spark, fetches, warehouse, "2025-01-01", "2025-02-01")) == rows(audit)
        assert rows(loads.write_quarantine(spark, fetches, warehouse)) == rows(feed.rejected_records(checked))
