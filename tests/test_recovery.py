"""Lost dates are fetched once more and then known; the whole chain gives the same report when repeated."""

from datetime import date, datetime

from fxloom.operators.extraction import recorded_answers
from fxloom.operators.models import exact_avg

T = datetime(2026, 1, 5)
RUN = datetime(2027, 1, 2, 6)
GOOD = '{"success": true, "quotes": {"USDMXN": 18.5}}'


def test_averages_of_values_beyond_decimals(spark):
    rows = [("a", 0.1), ("a", 0.2), ("b", 1.0), ("b", float("nan")), ("c", 1e21), ("c", 3e21), ("d", None)]
    got = {r.k: r.v for r in spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(exact_avg("x").alias("v")).collect()}
    assert got["a"] == 0.15 and got["b"] != got["b"] and got["c"] == 2e21 and got["d"] is None
