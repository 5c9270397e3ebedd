"""Build the rate models in dependency order.

staging (view) -> daily change (view) -> weekly comparison (stored table)
-> weekly report (view). A model whose build fails stops its downstream models,
which are reported as skipped; independent models still build. Later builds
refresh the stored weekly table from changed rows only and merge it by
``curr_first_week_day``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.operators import incremental, models, rates
from fxloom.schemas import DEFAULT_RUN_TS, REPORT_PAIR
from fxloom.session import new_work_dir
from fxloom.sources.sinks import VersionedTable, materialize_view
from fxloom.sources.tables import read_table


@dataclass
class BuildResult:
    models: dict[str, DataFrame] = field(default_factory=dict)
    status: dict[str, str] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)


def build_models(
    spark: SparkSession, rates_df: DataFrame, weekly_store: VersionedTable, run_ts: datetime
) -> BuildResult:
    """Build staging, daily change, weekly comparison and report, in that order."""
    out = BuildResult()

    def staging():
        return materialize_view(rates.stage_rates(rates_df), "stage_rates")

    def daily():
        series = rates.pair_series(out.models["stage_rates"], REPORT_PAIR)
        change = models.daily_change(series, keys=(), on_zero="error").select(
            "prev_date",
            "date_val",
            F.col("prev_rate").alias(f"prev_{REPORT_PAIR}"),
            F.col("rate").alias(REPORT_PAIR),
            "prc_change",
        )
        return materialize_view(change, "daily_change")

    def weekly():
        series = rates.pair_series(out.models["stage_rates"], REPORT_PAIR)
        stored = weekly_store.read()
        if stored is None:
            built = models.weekly_comparison(series, run_ts, keys=(), on_zero="error")
        else:
            built = incremental.refresh_changed_rows_only(series, stored, run_ts, keys=(), on_zero="error")
        return weekly_store.write(built).orderBy("prev_first_week_day")

    def report():
        return materialize_view(models.weekly_report(out.models["weekly_comparison"]), "weekly_report")

    steps = [
        ("stage_rates", (), staging),
        ("daily_change", ("stage_rates",), daily),
        ("weekly_comparison", ("stage_rates",), weekly),
        ("weekly_report", ("weekly_comparison",), report),
    ]
    for name, upstream, build in steps:
        if any(out.status.get(u) != "built" for u in upstream):
            out.status[name] = "skipped"
            continue
        try:
            out.models[name] = build()
            out.status[name] = "built"
        except Exception as err:
            out.status[name] = "failed"
            out.errors[name] = str(err)
    return out


def models_build(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """A first build of all rate models; returns the weekly report rows."""
    store = VersionedTable(spark, new_work_dir(spark, "models_build") + "/weekly_comparison")
    result = build_models(spark, read_table(spark, tables_dir, "fx_rates"), store, run_ts)
    if result.status.get("weekly_report") != "built":
        raise RuntimeError(f"model build did not reach the report: {result.status} {result.errors}")
    return result.models["weekly_report"]
