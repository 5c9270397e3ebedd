"""Recovery of lost dates: completed in the ledger, but without a usable document.

Extraction never asks for a completed date again, so a document that was lost, damaged or rejected afterwards leaves a
gap that no other job closes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.scalar import COMPLETED, FAILED, ntz
from fxloom.operators.extraction import classify_answers
from fxloom.operators.raw import new_files
from fxloom.operators.rates import document_date, document_dates
from fxloom.plans.extraction import FetchStep
from fxloom.plans.history import fetched_files
from fxloom.plans.scheduled import take_over_ledger
from fxloom.schemas import FLAGSHIP_PROCESS
from fxloom.sources.store import Store, Write, month_of, names


def lost_dates(ledger: DataFrame, raw: DataFrame, named: DataFrame) -> DataFrame:
    """``(date, reason)``: the flagship's completed dates without a successful document in ``raw``.

    ``reason`` is 'unusable' when one of the file names in ``named`` holds the date, else 'no_document'.
    """
    completed = ledger.where((F.col("process_name") == FLAGSHIP_PROCESS) & (F.col("status") == COMPLETED)).select(F.col("extract_date").alias("date")).distinct()
    usable = document_dates(raw).select(F.col("date_val").alias("date")).distinct()
    seen = named.select(document_date(F.col("filename")).alias("date")).distinct().withColumn("seen", F.lit(True))
    lost = completed.join(usable, "date", "left_anti").join(seen, "date", "left")
    return lost.select("date", F.when(F.col("seen"), "unusable").otherwise("no_document").alias("reason"))


def recover_lost_dates(store: Store, ledger: DataFrame, fetch: FetchStep, run_ts: datetime) -> DataFrame:
    """Fetch the lost dates of ``store``'s raw table again; returns ``(date, reason, status)`` for each.

    In one step, successful answers join the raw table, failed ones become error records in ``documents``, and the ledger
    rows of dates that failed again are set to 'Failed', so that extraction can ask for them. ``ledger`` is used only if the store
    has none yet. Landed files have to be loaded before. A second call finds nothing lost.
    """
    take_over_ledger(store, ledger)
    rejected = store.read("rejected")
    named = store.read("raw").select("filename")
    store.write({"lost": Write(lost_dates(store.read("ledger"), store.read("raw"), named if rejected is None else named.union(rejected.select("filename"))))})
    lost = store.read("lost")
    # Stored before use: computing the answers again would call the service again.
    store.write({"recovered": Write(classify_answers(fetch(lost.select("date"))).withColumn("fetched_at", ntz(run_ts)))})
    answers = store.read("recovered")
    by_date = answers.select("date", "status", "http_status", "body", "fetched_at", month_of("date").alias("month"))
    failed = answers.where(F.col("status") == FAILED).select(F.col("date").alias("extract_date"), F.lit(True).alias("lost"))
    months = names(failed, month_of("extract_date"))
    again = F.col("lost") & (F.col("process_name") == FLAGSHIP_PROCESS)
    book = store.read("ledger", months)
    book = book.join(failed, "extract_date", "left").withColumn("status", F.when(again, FAILED).otherwise(F.col("status"))).select(book.columns)
    load = f"recovered-{run_ts:%Y-%m-%dT%H%M%S}"
    store.write(
        {
            "raw": Write(new_files(fetched_files(answers), None).withColumn("load", F.lit(load)), "load"),
            "documents": store.merged("documents", by_date, ["date", "status"], "month"),
            "ledger": Write(book, "month", months),
        }
    )
    return lost.join(answers.select("date", "status"), "date")
