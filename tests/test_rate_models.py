"""Rate models against their reference SQL, plus hand-computed cases."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fxloom.operators import models, quality, rates
from fxloom.plans import rate_models as jobs
from fxloom.plans import sql
from fxloom.schemas import PAIRS, RATES

ORACLE_JOBS = [
    "weekly_comparison",
    "weekly_comparison_all_pairs",
    "weekly_report",
    "weekly_report_all_pairs",
    "daily_change",
    "daily_change_all_pairs",
    "weekly_rollup",
    "wide_to_long",
    "check_unique",
    "check_not_null",
    "check_freshness",
    "data_tests",
    "weekly_last_value",
    "currency_correlations",
    "weekly_report_history",
]


def _wide(spark, rows):
    """A wide rate table holding only USD/MXN values (other pairs NULL)."""
    full = [
        (i, d, *[v if p == "usdmxn" else None for p in PAIRS], u)
        for (i, d, v, u) in rows
    ]
    return spark.createDataFrame(full, RATES)


def _day(m, d):
    return date(2025, m, d)


def _golden(spark):
    values = [
        ((6, 30), 20.0), ((7, 1), 21.0), ((7, 6), 19.0),
        ((7, 7), 18.0), ((7, 8), 20.0), ((7, 9), 16.0),
        ((7, 14), 20.0),
        ((7, 28), 22.0), ((7, 29), None),
        ((8, 4), 22.0),
    ]
    rows = []
    for i, ((m, d), v) in enumerate(values):
        day = _day(m, d)
        rows.append((i + 1, day, v, datetime.combine(day + timedelta(days=1), datetime.min.time()).replace(hour=6)))
    return _wide(spark, rows)


def test_golden_daily_change(spark):
    series = rates.pair_series(_golden(spark), "usdmxn")
    got = {r.date_val: r.prc_change for r in models.daily_change(series, keys=(), on_zero="error").collect()}
    assert got == {
        _day(7, 1): 5.0,
        _day(7, 7): -5.26,
        _day(7, 8): 11.11,
        _day(7, 9): -20.0,
        _day(7, 29): None,
    }


def test_golden_weekly_report(spark):
    comparison = jobs.usdmxn_comparison(_golden(spark), datetime(2025, 9, 1))
    report = models.weekly_report(comparison).collect()
    got = {
        r.week_comparison_text: (r.diff_last_val, r.percentage_diff_last_val, r.diff_max_val,
                                 r.percentage_diff_max_val, r.diff_avg_val, r.percentage_diff_avg_val, r.slope)
        for r in report
    }
    assert got == {
        "2025-06-30/2025-07-07": (1.0 + 2.0, 15.79, 1.0, 4.76, 2.0, 10.0, "INCREASE"),
        "2025-07-07/2025-07-14": (-4.0, -25.0, 0.0, 0.0, -2.0, -11.11, "DECREASE"),
        "2025-07-28/2025-08-04": (None, None, 0.0, 0.0, 0.0, 0.0, "SAME"),
    }
    assert [r.prev_first_week_day for r in report] == sorted(r.prev_first_week_day for r in report)


def test_closing_value_ties_prefer_greatest_id_and_keep_null(spark):
    d = date(2025, 7, 7)
    u = datetime(2025, 7, 8, 6)
    series = spark.createDataFrame(
        [("p", 1, d, 10.0, u), ("p", None, d, 30.0, u), ("p", 2, d, None, u), ("p", 5, d - timedelta(days=1), 50.0, u)],
        "pair string, id long, date_val date, rate double, updated_at timestamp_ntz",
    )
    row = models.weekly_rollup(series).where(F.col("first_week_day") == d).collect()[0]
    assert row.last_weekly_value is None
    assert row.max_val == 30.0
    assert row.avg_val == pytest.approx(20.0)


def test_week_spanning_new_year_starts_on_monday(spark):
    series = spark.createDataFrame(
        [("p", 1, date(2025, 1, 1), 1.0, None)],
        "pair string, id long, date_val date, rate double, updated_at timestamp_ntz",
    )
    assert models.weekly_rollup(series).collect()[0].first_week_day == date(2024, 12, 30)


def test_zero_previous_rate_is_an_error_for_the_report_pair(spark):
    rows = [(1, date(2025, 7, 7), 0.0, None), (2, date(2025, 7, 14), 1.0, None)]
    comparison = jobs.usdmxn_comparison(_wide(spark, rows), datetime(2025, 9, 1))
    with pytest.raises(Exception, match="division by a zero"):
        comparison.collect()


def test_zero_previous_rate_gives_null_for_all_pairs(spark):
    rows = [(1, date(2025, 7, 7), 0.0, None), (2, date(2025, 7, 8), 1.0, None)]
    got = models.daily_change(rates.pair_series(_wide(spark, rows), "usdmxn"), keys=(), on_zero="null").collect()
    assert [r.prc_change for r in got] == [None]


def test_repeated_dates_multiply_daily_rows(spark):
    rows = [(1, date(2025, 7, 7), 1.0, None), (2, date(2025, 7, 7), 2.0, None), (3, date(2025, 7, 8), 4.0, None)]
    got = models.daily_change(rates.pair_series(_wide(spark, rows), "usdmxn"), keys=(), on_zero="error").collect()
    assert sorted(r.prc_change for r in got) == [100.0, 300.0]


@pytest.mark.parametrize(
    "age, status",
    [
        (timedelta(days=3), "pass"),
        (timedelta(days=3, seconds=1), "warn"),
        (timedelta(days=7), "warn"),
        (timedelta(days=7, seconds=1), "error"),
    ],
)
def test_freshness_limits(spark, age, status):
    latest = datetime(2026, 5, 1, 6, 0, 0)
    df = spark.createDataFrame([(latest,)], "updated_at timestamp_ntz")
    row = quality.freshness(df, "updated_at", latest + age, table_name="t").collect()[0]
    assert row.status == status
    assert row.age_seconds == int(age.total_seconds())


def test_freshness_of_empty_table_is_error(spark):
    df = spark.createDataFrame([], "updated_at timestamp_ntz")
    row = quality.freshness(df, "updated_at", datetime(2026, 1, 1)).collect()[0]
    assert (row.latest, row.age_seconds, row.status) == (None, None, "error")


def test_long_to_wide_restores_non_null_rates(spark, small_dir):
    table = jobs._rates(spark, small_dir)
    once = table.groupBy("date_val").count().where("count = 1").select("date_val")
    wide = table.join(once, "date_val", "left_semi")
    long = rates.wide_to_long(wide).where(F.col("rate").isNotNull())
    back = rates.long_to_wide(long)
    a = rates.wide_to_long(back.withColumn("id", F.lit(None).cast("long"))).where(F.col("rate").isNotNull())
    assert a.select("date_val", "pair", "rate").exceptAll(long.select("date_val", "pair", "rate")).count() == 0
    assert long.select("date_val", "pair", "rate").exceptAll(a.select("date_val", "pair", "rate")).count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_long_to_wide_takes_the_latest_row_of_a_repeated_date(spark, parts):
    day, early, late = date(2026, 1, 1), datetime(2026, 1, 2), datetime(2026, 1, 3)
    long = spark.createDataFrame(
        [(1, day, "usdmxn", 1.0, early), (2, day, "usdmxn", 2.0, late), (3, day, "usdmxn", 3.0, late), (1, day, "usdeur", 4.0, early)],
        "id long, date_val date, pair string, rate double, updated_at timestamp_ntz",
    )
    back = rates.long_to_wide(long.repartition(parts), ["usdmxn", "usdeur"])
    assert [tuple(r) for r in back.collect()] == [(3, day, 3.0, 4.0, late)]


def test_weekly_models_aggregate_by_hash(spark, small_dir):
    plan = jobs.weekly_report_all_pairs(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_model_build_skips_models_downstream_of_a_failure(spark, tmp_path):
    from fxloom.plans.models_build import build_models
    from fxloom.sources.sinks import VersionedTable

    rows = [(1, date(2025, 7, 7), 0.0, None), (2, date(2025, 7, 14), 1.0, None)]  # zero previous rate
    store = VersionedTable(spark, str(tmp_path / "weekly"))
    result = build_models(spark, _wide(spark, rows), store, datetime(2025, 9, 1))
    assert result.status == {
        "stage_rates": "built",
        "daily_change": "built",
        "weekly_comparison": "failed",
        "weekly_report": "skipped",
    }
    assert not store.exists()


def test_second_model_build_refreshes_the_stored_weekly_table(spark, tmp_path):
    from fxloom.plans.models_build import build_models
    from fxloom.sources.sinks import VersionedTable

    store = VersionedTable(spark, str(tmp_path / "weekly"))
    golden = _golden(spark)
    first = build_models(spark, golden.where("date_val <= '2025-07-14'"), store, datetime(2025, 9, 1))
    assert first.status["weekly_report"] == "built"
    second = build_models(spark, golden, store, datetime(2025, 9, 2))
    assert second.status["weekly_report"] == "built"
    weeks = {r.curr_first_week_day for r in store.read().collect()}
    assert date(2025, 8, 4) in weeks and date(2025, 7, 14) in weeks


def test_report_history_follows_revisions(spark):
    # Documents made up for this test.
    document = lambda rate: f'{{"success": true, "quotes": {{"USDMXN": {rate}}}}}'
    at = lambda day: datetime(2026, 3, day)
    rows = [
        ("a/2026-02-02.json", at(1), document(20)), ("a/2026-02-09.json", at(2), document(19)), ("b/2026-02-09.json", at(3), document(19)),
        ("a/2026-02-09.json", at(4), document(18)), ("a/2026-02-09.json", at(5), document(19)), ("a/2026-02-02.json", at(6), '{"success": true, "quotes": {}}'),
        ("a/2026-02-02.json", at(7), document(20)), ("a/2026-02-02.json", at(7), document(20)),
    ]
    raw = spark.createDataFrame(rows, "filename string, last_modified timestamp_ntz, data string")
    got = models.weekly_report_history(rates.rate_versions(raw, "usdmxn")).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.prev_last_val, r.curr_last_val) for r in got] == [
        (at(2), at(4), 20, 19), (at(4), at(5), 20, 18), (at(5), at(6), 20, 19), (at(7), None, 20, 19),
    ]


def test_correlations_of_gaps_and_steady_rates(spark):
    # a and b change alike, c never changes, d lacks the day before each of its dates.
    rows = [(i, _day(7, i), p, r) for i in range(1, 5) for p, r in (("a", 2.0**i + i), ("b", 3 * (2.0**i + i)), ("c", 5.0), ("d", float(i))) if p != "d" or i % 2]
    got = rates.currency_correlations(spark.createDataFrame(rows * 2, "id long, date_val date, pair string, rate double"), ["a", "b", "c", "d"])
    found = {(r.pair_a, r.pair_b): (r.days, r.correlation and round(r.correlation, 9)) for r in got.collect()}
    assert found == {("a", "b"): (3, 1.0), ("a", "c"): (3, None), ("b", "c"): (3, None), ("a", "d"): (0, None), ("b", "d"): (0, None), ("c", "d"): (0, None)}
