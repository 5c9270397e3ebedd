"""Incremental weekly refresh: the frozen weeks of changed-rows-only refreshes, and the
law that changed-weeks refreshes equal a full build."""

import random
from datetime import date, datetime, timedelta

import pytest

from fxloom.operators import models

SERIES = "id long, date_val date, rate double, updated_at timestamp_ntz"
RUN = datetime(2025, 9, 1)


def _rows(values):
    out = []
    for i, (d, v) in enumerate(values):
        out.append((i + 1, d, v, datetime.combine(d + timedelta(days=1), datetime.min.time()).replace(hour=6)))
    return out


def _week(rows, monday):
    return [r for r in rows if r.curr_first_week_day == monday][0]


def _upto(spark, rows, last_day):
    return spark.createDataFrame([r for r in rows if r[1] <= last_day], SERIES)


GOLDEN = _rows(
    [
        (date(2025, 6, 30), 20.0), (date(2025, 7, 1), 21.0), (date(2025, 7, 6), 19.0),
        (date(2025, 7, 7), 18.0), (date(2025, 7, 8), 20.0), (date(2025, 7, 9), 16.0),
        (date(2025, 7, 14), 20.0),
    ]
)


def _random_history(seed, days=120):
    rng = random.Random(seed)
    start = date(2024, 12, 2)
    rows = []
    rid = 0
    for n in range(days):
        d = start + timedelta(days=n)
        if rng.random() < 0.15:
            continue  # a missing day
        for _ in range(2 if rng.random() < 0.05 else 1):  # sometimes a reloaded day
            rid += 1
            value = None if rng.random() < 0.05 else float(rng.randint(1000, 2000)) / 64
            late = timedelta(days=rng.choice([1, 1, 1, 5, 30]))
            rows.append((rid, d, value, datetime.combine(d, datetime.min.time()) + late + timedelta(hours=6)))
    return rows


def test_merge_adds_new_columns_with_nulls_for_old_rows(spark):
    from fxloom.sources.sinks import merge_by_key

    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    delta = spark.createDataFrame([(2, "B", 9), (3, "C", 7)], "k int, v string, extra int")
    got = sorted(tuple(r) for r in merge_by_key(target, delta, ["k"]).collect())
    assert got == [(1, "a", None), (2, "B", 9), (3, "C", 7)]
    assert merge_by_key(target, delta, ["k"]).columns == ["k", "v", "extra"]
