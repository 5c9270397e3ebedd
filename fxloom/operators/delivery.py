"""How far requested and missing days got: extracted, loaded as documents, or in the rate table.

Every stage is first reduced to its distinct dates (map-side), so repeated ledger rows,
documents and rates neither change a count nor travel through the joins.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.scalar import ntz
from fxloom.operators.rates import document_dates
from fxloom.operators.requests import pending_by_status, request_date_elements
from fxloom.schemas import FLAGSHIP_PROCESS


def _dates(df: DataFrame, column: str, flag: str, *keys: str) -> DataFrame:
    return df.select(*keys, F.col(column).alias("date")).distinct().withColumn(flag, F.lit(True))


def request_delivery(requests: DataFrame, ledger: DataFrame, raw: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per request: how many of its distinct valid dates reached each stage, and which lack a rate row.

    A date counts as extracted if any request of the same process completed it. The stages are judged
    independently. Requests without valid dates have zeros and an empty list.
    """
    asked = (
        request_date_elements(requests, keep=["process_name"]).where(F.col("requested_date").isNotNull())
        .select("request_id", "process_name", F.col("requested_date").alias("date")).distinct()
    )
    completed = _dates(ledger.where(F.col("status") == "Completed"), "extract_date", "extracted", "process_name")
    reached = (
        asked.join(completed, ["process_name", "date"], "left")
        .join(_dates(document_dates(raw), "date_val", "loaded"), "date", "left")
        .join(_dates(rates, "date_val", "in_rates"), "date", "left")
    )
    counts = reached.groupBy("request_id").agg(
        F.count("date").alias("dates_asked"),
        F.count("extracted").alias("dates_extracted"),
        F.count("loaded").alias("dates_loaded"),
        F.count("in_rates").alias("dates_in_rates"),
        F.array_sort(F.collect_list(F.when(F.col("in_rates").isNull(), F.col("date")))).alias("missing_dates"),
    )
    stages = ["dates_asked", "dates_extracted", "dates_loaded", "dates_in_rates"]
    return requests.select(F.col("id").alias("request_id"), "process_name", "status").join(counts, "request_id", "left").select(
        "request_id", "process_name", "status",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in stages],
        F.coalesce("missing_dates", F.array().cast("array<date>")).alias("missing_dates"),
    )


def missing_rate_days(requests: DataFrame, ledger: DataFrame, raw: DataFrame, rates: DataFrame, run_ts: datetime) -> DataFrame:
    """Calendar days without a rate row, up to the day before ``run_ts``, and the furthest stage each reached.

    ``reached`` is 'loaded' (a successful document exists), 'extracted' (completed in the ledger),
    'requested' (a pending request lists it) or 'none'. An empty rate table has no first day and gives no rows.
    """
    last = F.lit((run_ts - timedelta(days=1)).date())
    span = rates.agg(F.min("date_val").alias("first")).where(F.col("first") <= last)
    days = span.select(F.explode(F.sequence("first", last)).alias("date")).join(_dates(rates, "date_val", "in_rates"), "date", "left_anti")
    completed = ledger.where((F.col("process_name") == FLAGSHIP_PROCESS) & (F.col("status") == "Completed"))
    asked = request_date_elements(pending_by_status(requests))
    stage = F.when(F.col("loaded"), "loaded").when(F.col("extracted"), "extracted").when(F.col("requested"), "requested").otherwise("none")
    return (
        days.join(_dates(document_dates(raw), "date_val", "loaded"), "date", "left")
        .join(_dates(completed, "extract_date", "extracted"), "date", "left")
        .join(_dates(asked, "requested_date", "requested"), "date", "left")
        .select("date", stage.alias("reached"))
    )


def with_request_for(requests: DataFrame, days: DataFrame, run_ts: datetime) -> DataFrame:
    """``requests`` and one new request for all ``days`` that reached no stage; unchanged if there are none."""
    wanted = days.where("reached = 'none'").agg(F.array_sort(F.collect_list(F.date_format("date", "yyyy-MM-dd"))).alias("dates")).where(F.size("dates") > 0)
    next_id = F.coalesce(requests.agg(F.max("id")).scalar(), F.lit(0)) + 1
    values = {
        "id": next_id,
        "process_name": F.lit(FLAGSHIP_PROCESS),
        "status": F.lit("Requested"),
        "additional_info": F.to_json(F.struct("dates")),
        "ts_requested": ntz(run_ts),
        "ts_completed": F.lit(None),
    }
    return requests.unionByName(wanted.select(*[v.cast(requests.schema[c].dataType).alias(c) for c, v in values.items()]))
