"""The return forecast against what clients did, and its blindness to what came later."""

from pyspark.sql import functions as F

from basket.operators.returning import client_return_forecast
from basket.plans import reports

CUTOFF, END = "2024-10-01", "2024-12-31"


def test_forecast_tells_returning_clients(spark, medium):
    rows = client_return_forecast(reports.purchases(spark, medium), CUTOFF, END).toPandas()
    assert rows["client_id"].is_unique and rows["probability"].between(0, 1).all()
    assert abs(rows["probability"].mean() - rows["returned"].mean()) < 0.1
    ranks = rows["probability"].rank()
    back = rows["returned"].sum()
    won = (ranks[rows["returned"]].sum() - back * (back + 1) / 2) / (back * (len(rows) - back))
    assert won > 0.55, won


def test_later_purchases_change_no_probability(spark, small):
    purchases = reports.purchases(spark, small)
    known = purchases.where(F.col("purchase_datetime") < F.lit(CUTOFF).cast("timestamp_ntz"))
    forecast = {r.client_id: r.probability for r in client_return_forecast(purchases, CUTOFF, END).collect()}
    blind = client_return_forecast(known, CUTOFF, END).collect()
    assert {r.client_id: r.probability for r in blind} == forecast
    assert not any(r.returned for r in blind)


def test_first_clients_and_no_clients(spark, small):
    purchases = reports.purchases(spark, small)
    nobody = purchases.limit(0)
    assert client_return_forecast(nobody, CUTOFF, END).collect() == []
    day = purchases.agg(F.min(F.to_date("purchase_datetime"))).first()[0]
    early = client_return_forecast(purchases, day.replace(year=day.year + 1, month=1, day=1), END).collect()
    assert early and all(0 <= r.probability <= 1 for r in early)
