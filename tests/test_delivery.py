"""Delivery of requested days, on rows made up for these tests."""

from datetime import date, datetime

import pytest

from fxloom.operators import delivery
from fxloom.plans.delivery import request_missing_days
from fxloom.schemas import FLAGSHIP_PROCESS, LEDGER, REQUESTS
from fxloom.sources.sinks import VersionedTable

RUN = datetime(2026, 1, 9, 6)
RATES = "date_val date, usdmxn double"
GOOD, BAD = '{"success": true, "quotes": {}}', '{"success": false}'


def day(n: int) -> date:
    return date(2026, 1, n)


@pytest.fixture()
def tables(spark):
    info = '{"dates": ["2026-01-01", "2026-01-04", "2026-01-04", "2026-01-05", "2026-02-30", "2026-01-03"]}'
    requests = [
        (1, FLAGSHIP_PROCESS, "Requested", info, RUN, None),
        (2, "other", "Completed", '{"dates": ["2026-01-06", "2026-01-02"]}', RUN, RUN),
        (3, "other", None, "not json", RUN, None),
        (4, "other", "Failed", '{"dates": []}', RUN, None),
    ]
    done = [(FLAGSHIP_PROCESS, 4, "Completed"), (FLAGSHIP_PROCESS, 4, "Completed"), (FLAGSHIP_PROCESS, 5, "completed"), ("other", 6, "Completed"), ("OTHER", 2, "Completed")]
    ledger = [(2, process, day(n), status, 1, RUN, RUN) for process, n, status in done]
    raw = [("a/2026-01-03.json", RUN, GOOD), ("b/2026-01-03.json", RUN, GOOD), ("a/2026-01-05.json", RUN, BAD), ("a/2026-01-04.txt", RUN, GOOD), ("a/2026-01-07.json", RUN, None)]
    return (
        spark.createDataFrame(requests, REQUESTS),
        spark.createDataFrame(ledger, LEDGER),
        spark.createDataFrame(raw, "filename string, last_modified timestamp_ntz, data string"),
        spark.createDataFrame([(day(1), None), (day(2), 17.0), (day(2), 17.5), (None, 1.0)], RATES),
    )


def test_request_delivery_counts_distinct_dates_by_stage(tables):
    got = {r.request_id: tuple(r)[3:] for r in delivery.request_delivery(*tables).collect()}
    assert got == {
        1: (4, 1, 1, 1, [day(3), day(4), day(5)]),
        2: (2, 1, 0, 1, [day(6)]),
        3: (0, 0, 0, 0, []),
        4: (0, 0, 0, 0, []),
    }


def test_missing_days_have_their_furthest_stage_and_are_requested_once(spark, tables, tmp_path):
    first = {r.date: r.reached for r in request_missing_days(spark, *tables, str(tmp_path), RUN).collect()}
    assert first == {day(3): "loaded", day(4): "extracted", day(5): "requested", day(6): "none", day(7): "none", day(8): "none"}
    second = {r.date: r.reached for r in request_missing_days(spark, *tables, str(tmp_path), RUN).collect()}
    assert second == {**first, day(6): "requested", day(7): "requested", day(8): "requested"}
    stored = VersionedTable(spark, f"{tmp_path}/requests").read().where("id > 4").collect()
    assert [(r.id, r.process_name, r.status, r.additional_info) for r in stored] == [
        (5, FLAGSHIP_PROCESS, "Requested", '{"dates":["2026-01-06","2026-01-07","2026-01-08"]}')
    ]


def test_no_rates_no_missing_days(tables):
    requests, ledger, raw, rates = tables
    assert delivery.missing_rate_days(requests, ledger, raw, rates.where("false"), RUN).count() == 0
    assert delivery.missing_rate_days(requests, ledger, raw, rates, datetime(2025, 1, 1)).count() == 0
