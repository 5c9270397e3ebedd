"""Rate-model jobs over a folder of source tables.

Each job reads ``fx_rates`` from ``tables_dir``, runs one model and performs its
materialization: staging, daily change and the report are published as views;
the weekly comparison is stored as a table under the session's checkpoint
folder. The USD/MXN jobs are the one-series case of the all-pairs plans.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.operators import models, quality, rates
from fxloom.schemas import DEFAULT_RUN_TS, PAIRS, RATES, REPORT_PAIR
from fxloom.session import new_work_dir
from fxloom.sources.sinks import materialize_table, materialize_view
from fxloom.sources.tables import read_table


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fx_rates")


def stage_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view of the rate table."""
    return materialize_view(rates.stage_rates(_rates(spark, tables_dir)), "stage_rates")


def wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate table as one row per date and pair."""
    return rates.wide_to_long(_rates(spark, tables_dir))


def daily_rates_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rate for every pair on every calendar day, for valuing amounts on days without one."""
    return rates.daily_rates_filled(wide_to_long(spark, tables_dir))


def rate_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that differ between the rate table and the raw documents, or are missing on one side."""
    return rates.rate_mismatches(wide_to_long(spark, tables_dir), rates.raw_to_long(read_table(spark, tables_dir, "fx_raw")))


def currency_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the daily changes of every two currencies go together, to see which ones move with the peso."""
    return rates.currency_correlations(wide_to_long(spark, tables_dir))


def weekly_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of the USD/MXN weekly report as documents arrived, to see which published weeks were revised."""
    return models.weekly_report_history(rates.rate_versions(read_table(spark, tables_dir, "fx_raw"), REPORT_PAIR))


def daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD/MXN day-over-day change, published as a view. A zero previous rate is an error."""
    series = rates.pair_series(_rates(spark, tables_dir), REPORT_PAIR)
    out = models.daily_change(series, keys=(), on_zero="error").select(
        "prev_date",
        "date_val",
        F.col("prev_rate").alias(f"prev_{REPORT_PAIR}"),
        F.col("rate").alias(REPORT_PAIR),
        "prc_change",
    )
    return materialize_view(out, "daily_change")


def daily_change_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of every pair; a zero previous rate gives NULL."""
    return models.daily_change_of_pairs(_rates(spark, tables_dir), PAIRS)


def weekly_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD/MXN rows with their week's closing value (window form)."""
    series = rates.pair_series(_rates(spark, tables_dir), REPORT_PAIR)
    return models.weekly_last_value(series, keys=())


def long_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long form pivoted back to one row per date (169 rate columns)."""
    return rates.long_to_wide(rates.wide_to_long(_rates(spark, tables_dir)))


def weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and Monday week: closing, highest, average rate and latest update."""
    return models.weekly_rollup(rates.wide_to_long(_rates(spark, tables_dir)), keys=("pair",))


def usdmxn_comparison(rates_df: DataFrame, run_ts: datetime) -> DataFrame:
    """The USD/MXN weekly comparison of a wide rate table, ordered by previous week."""
    return models.weekly_comparison(
        rates.pair_series(rates_df, REPORT_PAIR), run_ts, keys=(), on_zero="error", order=True
    )


def weekly_comparison(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """USD/MXN week-over-week comparison, stored as a table (replacing earlier contents)."""
    built = usdmxn_comparison(_rates(spark, tables_dir), run_ts)
    stored = materialize_table(spark, built, new_work_dir(spark, "weekly_comparison"))
    return stored.orderBy("prev_first_week_day")


def weekly_report(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """USD/MXN weekly report, published as a view."""
    report = models.weekly_report(usdmxn_comparison(_rates(spark, tables_dir), run_ts))
    return materialize_view(report, "weekly_report")


def all_pairs_comparison(rates_df: DataFrame, run_ts: datetime) -> DataFrame:
    return models.weekly_comparison(rates.wide_to_long(rates_df), run_ts, keys=("pair",), on_zero="null")


def weekly_comparison_all_pairs(
    spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Week-over-week comparison of every pair, stored as a table."""
    built = all_pairs_comparison(_rates(spark, tables_dir), run_ts)
    return materialize_table(spark, built, new_work_dir(spark, "weekly_comparison_all_pairs"))


def weekly_report_all_pairs(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The weekly report of every pair."""
    return models.weekly_report(all_pairs_comparison(_rates(spark, tables_dir), run_ts), keys=("pair",))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of the rate table's key columns."""
    return quality.repeated_values(_rates(spark, tables_dir), ["id", "date_val"])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every rate-table column."""
    return quality.null_counts(_rates(spark, tables_dir), [f.name for f in RATES.fields])


def check_freshness(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Freshness of the rate table at ``as_of``: warn after 3 days, error after 7."""
    return quality.freshness(_rates(spark, tables_dir), "updated_at", as_of, table_name="fx_rates")


def data_tests(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The six declared data tests, run on the built models."""
    rates_df = _rates(spark, tables_dir)
    comparison = usdmxn_comparison(rates_df, run_ts)
    return quality.column_tests(rates_df, "fx_rates", ["id", "date_val"]).unionByName(
        quality.column_tests(comparison, "weekly_comparison", ["week_comparison_text"])
    )

