"""Delivery jobs: follow requested days to the rate table, and request days that nobody asked for."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fxloom.operators import delivery
from fxloom.schemas import DEFAULT_RUN_TS
from fxloom.session import new_work_dir
from fxloom.sources.sinks import VersionedTable
from fxloom.sources.tables import read_table

_SOURCES = ("fx_requests", "fx_extracted_dates", "fx_raw", "fx_rates")


def request_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the number of its dates at each stage and those still without rates."""
    return delivery.request_delivery(*(read_table(spark, tables_dir, name) for name in _SOURCES))


def request_missing_days(
    spark: SparkSession, requests: DataFrame, ledger: DataFrame, raw: DataFrame, rates: DataFrame, state_dir: str, run_ts: datetime
) -> DataFrame:
    """Find the days without rates and request those at 'none' in the request table stored in ``state_dir``.

    The first run starts from ``requests``. Later runs take the stored table and requests whose id is new,
    see the days as requested and add nothing.
    """
    table = VersionedTable(spark, f"{state_dir}/requests")
    stored = table.read()
    if stored is not None:
        requests = stored.unionByName(requests.join(stored.select("id"), "id", "left_anti"))
    days = VersionedTable(spark, f"{state_dir}/missing_days").write(delivery.missing_rate_days(requests, ledger, raw, rates, run_ts))
    if stored is None or not days.where("reached = 'none'").isEmpty():
        table.write(delivery.with_request_for(requests, days, run_ts))
    return days


def missing_rate_days(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The days that the rate table lacks, with the stage each reached; stores a request for those at none."""
    sources = (read_table(spark, tables_dir, name) for name in _SOURCES)
    return request_missing_days(spark, *sources, new_work_dir(spark, "missing-rate-days"), run_ts)
