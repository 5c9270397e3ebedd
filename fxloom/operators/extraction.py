"""Extraction pass over the control tables, as set-based DataFrame steps.

Pending requests become work items (one per date element and matching ledger
row), items decide to skip, fetch or reject, each distinct date is fetched
once, and the outcomes flow back into the ledger and the request queue.

Two rule sets exist. The *workflow* rules look the ledger up by process and
date, write it back by request and date, and mark a request 'Failed' if any
date failed. The *script* rules use a status prefix, touch completed dates not
at all, keep one ledger row per process and date, and write 'Failed: N'.

Every step is a join or an aggregation; nothing is collected to the driver.
The ledger is the largest input: it is reduced to ``(process, date, status,
count)`` before joining, so a date with many ledger rows costs one row in the
shuffle and is expanded only where the result needs it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.scalar import (
    COMPLETED,
    FAILED,
    UNTRACKED,
    date_url,
    default_status,
    error_name,
    json_success,
    ntz,
    payload_name,
)
from fxloom.operators.requests import request_items_source

SKIP, FETCH, REJECT = "skip", "fetch", "reject"

_KEEP = ("process_name", "ts_requested")


def _ts(value: datetime):
    return ntz(value)


def _ledger_of(ledger: DataFrame, process_name: str | None) -> DataFrame:
    return ledger if process_name is None else ledger.where(F.col("process_name") == F.lit(process_name))


# ------------------------------------------------------------- work items


def plan_work_items(pending: DataFrame, ledger: DataFrame, process_name: str | None = None) -> DataFrame:
    """The work items of a pass, before any fetch.

    Each valid date element joins the ledger rows of the request's own process
    with that date: one item per matching row, ``initial_status`` the row's
    status, or 'Untracked' for no match or a NULL status. An invalid element, or
    info without a date array, gives one item with NULL date and status.
    ``action`` is 'skip' for 'Completed', 'fetch' for 'Failed' and 'Untracked',
    'reject' otherwise (compared exactly).

    Columns: ``request_id, process_name, ts_requested, pos, date, initial_status, action``.
    """
    return expand_copies(counted_work_items(pending, ledger, process_name), "copies", ["request_id", "pos", "date", "initial_status"])


def counted_work_items(pending: DataFrame, ledger: DataFrame, process_name: str | None = None) -> DataFrame:
    """``plan_work_items`` with equal items in one row, their number in ``copies``.

    A date's items are as many as the requests for it times its ledger rows, so they grow much faster than both tables.
    """
    source = request_items_source(pending, keep=_KEEP)
    valid = source.where(F.col("requested_date").isNotNull())
    invalid = source.where(F.col("requested_date").isNull()).select(
        "request_id", *_KEEP, "pos",
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("string").alias("initial_status"),
        F.lit(1).cast("long").alias("copies"),
    )
    counts = (
        _ledger_of(ledger, process_name)
        .groupBy(F.col("process_name").alias("l_process"), F.col("extract_date").alias("l_date"), F.col("status").alias("l_status"))
        .agg(F.count(F.lit(1)).alias("l_rows"))
    )
    matched = valid.join(
        counts,
        (valid["process_name"] == counts["l_process"]) & (valid["requested_date"] == counts["l_date"]),
        "left",
    ).select(
        "request_id", *_KEEP, "pos",
        F.col("requested_date").alias("date"),
        default_status(F.col("l_status")).alias("initial_status"),
        F.coalesce(F.col("l_rows"), F.lit(1)).alias("copies"),
    )
    items = matched.unionByName(invalid)
    initial = F.col("initial_status")
    action = (
        F.when(initial == COMPLETED, F.lit(SKIP))
        .when(initial.isin(FAILED, UNTRACKED), F.lit(FETCH))
        .otherwise(F.lit(REJECT))
    )
    return items.withColumn("action", action)


# Largest number of copies one task expands from a single row.
COPIES_PER_CHUNK = 10_000


def expand_copies(df: DataFrame, count_col: str, spread_by: list[str], chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, without materializing a huge array or
    leaving a hot row's whole expansion to one task.

    Counts are cut into chunks of at most ``chunk`` copies; the chunk rows (a
    small number) are hash-spread over the tasks, and only then expanded.
    """
    n = F.col(count_col).cast("long")
    chunked = df.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))).alias("_chunk"))
    spread = chunked.repartition(*spread_by, "_chunk")
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk).cast("int")
    return spread.select("*", F.explode(F.array_repeat(F.lit(0), size)).alias("_copy")).drop(count_col, "_chunk", "_copy")


def dates_to_fetch(items: DataFrame) -> DataFrame:
    """Distinct dates the pass must fetch (each fetched once, whatever asks for it)."""
    return items.where((F.col("action") == FETCH) & F.col("date").isNotNull()).select("date").distinct()


# ------------------------------------------------------------------ fetch


def recorded_answers(dates: DataFrame, responses: DataFrame) -> DataFrame:
    """Offline fetch: the recorded service answer for each date, ``(date, http_status, body)``.

    A date without a recorded answer gets NULL status and body: the call failed.
    """
    answers = responses.select(F.col("request_date").alias("date"), "http_status", "body")
    return dates.join(answers, "date", "left")


Fetcher = Callable[[str], tuple[int | None, str | None]]


def live_answers(dates: DataFrame, fetcher: Fetcher, partitions: int, answers_dir: str, pause_seconds: float = 0.0) -> DataFrame:
    """Fetch each date with ``fetcher(yyyy-mm-dd) -> (http_status, body)`` on the executors.

    ``partitions`` bounds how many calls run at once (one stream of calls per
    task) and ``pause_seconds`` spaces the calls of one stream. The fetcher owns
    the service address and access key, so neither enters a column or a log.
    A fetch that raises gives NULL status and body.

    Every answer is kept in ``answers_dir``, a folder that all executors share, as soon as it arrives. A task that runs
    again after a failure takes the dates it has from there and calls the service for the others only. Use a
    new folder for each run, since kept answers are never asked for again.
    """

    def fetch_batches(batches):
        import json
        import time
        import uuid

        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(answers_dir if "://" in answers_dir else f"file://{answers_dir.removeprefix('file:')}")
        files.create_dir(root, recursive=True)

        def answer(day: str) -> list:
            kept = f"{root}/{day}.json"
            if files.get_file_info(kept).type == fs.FileType.File:
                with files.open_input_stream(kept) as stream:
                    return json.loads(stream.read())
            try:
                found = list(fetcher(day))
            except Exception:
                found = [None, None]
            aside = f"{root}/{uuid.uuid4().hex}.tmp"
            with files.open_output_stream(aside) as stream:
                stream.write(json.dumps(found).encode())
            files.move(aside, kept)
            if pause_seconds:
                time.sleep(pause_seconds)
            return found

        for pdf in batches:
            found = [answer(d.isoformat()) for d in pdf["date"]]
            yield pd.DataFrame(
                {"date": pdf["date"], "http_status": pd.array([s for s, _ in found], dtype="Int32"), "body": [b for _, b in found]}
            )

    return dates.repartition(partitions, "date").mapInPandas(
        fetch_batches, "date date, http_status int, body string"
    )


def classify_answers(answers: DataFrame) -> DataFrame:
    """Add ``status``: 'Completed' only for HTTP 200 whose body is JSON with top-level
    ``success`` the boolean true; otherwise 'Failed' (transport errors included).
    Adds ``error_text``: the body of failed answers."""
    ok = (F.col("http_status") == 200) & F.coalesce(json_success(F.col("body")) == F.lit(True), F.lit(False))
    status = F.when(ok, F.lit(COMPLETED)).otherwise(F.lit(FAILED))
    return answers.withColumn("status", status).withColumn(
        "error_text", F.when(F.col("status") == FAILED, F.col("body"))
    )


def payload_records(classified: DataFrame) -> DataFrame:
    """Successful answers as payloads: ``(date, payload_name, payload)``."""
    return classified.where(F.col("status") == COMPLETED).select(
        "date", payload_name(F.col("date")).alias("payload_name"), F.col("body").alias("payload")
    )


def error_records(classified: DataFrame) -> DataFrame:
    """Failed answers as error records: ``(date, error_name, http_status, body)``."""
    return classified.where(F.col("status") == FAILED).select(
        "date", error_name(F.col("date")).alias("error_name"), "http_status", "body"
    )


def date_addresses(dates: DataFrame, base_url: str) -> DataFrame:
    """Service address and file names per date to fetch; the access key is never a column."""
    return dates.select(
        "date",
        date_url(base_url, F.col("date")).alias("url"),
        payload_name(F.col("date")).alias("payload_name"),
        error_name(F.col("date")).alias("error_name"),
    )


# ------------------------------------------------------- workflow outcome


def finish_items(items: DataFrame, classified: DataFrame) -> DataFrame:
    """Final item status: skipped items stay 'Completed', fetched items take their
    date's answer status, rejected and invalid items are 'Failed'."""
    outcome = classified.select("date", F.col("status").alias("_outcome"))
    joined = items.join(outcome, "date", "left")
    status = (
        F.when(F.col("action") == SKIP, F.lit(COMPLETED))
        .when((F.col("action") == FETCH) & F.col("date").isNotNull(), F.coalesce(F.col("_outcome"), F.lit(FAILED)))
        .otherwise(F.lit(FAILED))
    )
    return joined.withColumn("status", status).drop("_outcome")


def ledger_inserts(finished: DataFrame, run_ts: datetime) -> DataFrame:
    """Ledger rows for items that had none: one per 'Untracked' item with a date,
    ``record_count`` 1 and ``ts_completed`` the run time (also when it failed)."""
    untracked = finished.where((F.col("initial_status") == UNTRACKED) & F.col("date").isNotNull())
    if "copies" in untracked.columns:
        untracked = expand_copies(untracked, "copies", ["request_id", "pos", "date"])
    return untracked.select(
        "request_id",
        "process_name",
        F.col("date").alias("extract_date"),
        "status",
        F.lit(1).alias("record_count"),
        "ts_requested",
        _ts(run_ts).alias("ts_completed"),
    )


def ledger_changes(finished: DataFrame) -> DataFrame:
    """``(_rid, _date, _completed)``: the requests and dates whose ledger rows a workflow pass restamps, and whether they completed."""
    return (
        finished.where(F.col("initial_status").isin(COMPLETED, FAILED) & F.col("date").isNotNull())
        .groupBy(F.col("request_id").alias("_rid"), F.col("date").alias("_date"))
        .agg(F.max(F.col("status") == COMPLETED).alias("_completed"))
    )


def ledger_after_workflow(ledger: DataFrame, finished: DataFrame, run_ts: datetime, changes: DataFrame | None = None) -> DataFrame:
    """The whole ledger after a workflow pass.

    Rows whose ``(request_id, extract_date)`` equals that of an item that started
    'Completed' or 'Failed' take the item's final status ('Completed' if such
    items disagree) and, when 'Completed', the run time; other rows are
    unchanged. The inserts are then added. The changes are small next to the
    ledger: who knows their number can pass them (``ledger_changes``) with a
    broadcast hint, which keeps the ledger in place.
    """
    if changes is None:
        changes = ledger_changes(finished)
    joined = ledger.join(
        changes,
        (ledger["request_id"] == changes["_rid"]) & (ledger["extract_date"] == changes["_date"]),
        "left",
    )
    new_status = F.when(F.col("_completed"), F.lit(COMPLETED)).otherwise(F.lit(FAILED))
    touched = F.col("_rid").isNotNull()
    updated = joined.select(
        "request_id",
        "process_name",
        "extract_date",
        F.when(touched, new_status).otherwise(F.col("status")).alias("status"),
        "record_count",
        "ts_requested",
        F.when(touched & F.col("_completed"), _ts(run_ts)).otherwise(F.col("ts_completed")).alias("ts_completed"),
    )
    return updated.unionByName(ledger_inserts(finished, run_ts))


def request_verdicts(pending: DataFrame, finished: DataFrame) -> DataFrame:
    """``(request_id, request_status)``: 'Failed' if any item failed, else 'Completed'
    (a request without items completes)."""
    failed = finished.groupBy("request_id").agg(F.max(F.col("status") == FAILED).alias("_any_failed"))
    return pending.select(F.col("id").alias("request_id")).join(failed, "request_id", "left").select(
        "request_id",
        F.when(F.coalesce(F.col("_any_failed"), F.lit(False)), F.lit(FAILED)).otherwise(F.lit(COMPLETED)).alias(
            "request_status"
        ),
    )


def requests_after(requests: DataFrame, verdicts: DataFrame, run_ts: datetime) -> DataFrame:
    """The whole request table with each verdict written; ``ts_completed`` is the run
    time for 'Completed' verdicts and unchanged otherwise."""
    v = verdicts.select(F.col("request_id").alias("_rid"), F.col("request_status").alias("_verdict"))
    joined = requests.join(v, requests["id"] == v["_rid"], "left")
    return joined.select(
        "id",
        "process_name",
        F.coalesce(F.col("_verdict"), F.col("status")).alias("status"),
        "additional_info",
        "ts_requested",
        F.when(F.col("_verdict") == COMPLETED, _ts(run_ts)).otherwise(F.col("ts_completed")).alias("ts_completed"),
    )


def failure_counts(pending: DataFrame, finished: DataFrame) -> DataFrame:
    """Per pending request: fetched dates that succeeded and failed, and the
    'Completed' / 'Failed: N' verdict text. Skipped and date-less items do not count."""
    fetched = F.col("initial_status").isin(FAILED, UNTRACKED) & F.col("date").isNotNull()
    counts = finished.groupBy("request_id").agg(
        F.count_if(fetched & (F.col("status") == COMPLETED)).alias("fetched_ok"),
        F.count_if(fetched & (F.col("status") == FAILED)).alias("fetched_failed"),
    )
    out = pending.select(F.col("id").alias("request_id")).join(counts, "request_id", "left").select(
        "request_id",
        F.coalesce("fetched_ok", F.lit(0)).cast("bigint").alias("fetched_ok"),
        F.coalesce("fetched_failed", F.lit(0)).cast("bigint").alias("fetched_failed"),
    )
    return out.withColumn("verdict", _verdict_text(F.col("fetched_failed")))


def _verdict_text(failed):
    return F.when(failed == 0, F.lit(COMPLETED)).otherwise(F.concat(F.lit("Failed: "), failed.cast("string")))


def _dates_by(entries, field: str):
    keys = F.array_sort(F.array_distinct(F.transform(entries, lambda e: e[field])))
    values = F.transform(
        keys,
        lambda k: F.array_sort(F.transform(F.filter(entries, lambda e: e[field] == k), lambda e: e["date"])),
    )
    return F.map_from_arrays(keys, values)


def dates_by_status(pending: DataFrame, finished: DataFrame) -> DataFrame:
    """Per pending request: its valid dates grouped by initial status and by final status.

    One aggregation per request collects ``(initial_status, status, date)`` once;
    both maps are built from that list with higher-order functions.
    """
    per_request = (
        finished.where(F.col("date").isNotNull())
        .groupBy("request_id")
        .agg(F.collect_list(F.struct("initial_status", "status", "date")).alias("_entries"))
    )
    entries = F.coalesce(
        F.col("_entries"),
        F.array().cast("array<struct<initial_status:string,status:string,date:date>>"),
    )
    return pending.select(F.col("id").alias("request_id")).join(per_request, "request_id", "left").select(
        "request_id",
        _dates_by(entries, "initial_status").alias("initial_status_by_date"),
        _dates_by(entries, "status").alias("status_by_date"),
    )


# --------------------------------------------------------- script rules


def script_request_dates(pending: DataFrame, ledger: DataFrame, process_name: str | None = None) -> DataFrame:
    """Per pending request (script rules): its distinct valid dates, each marked
    ``done`` when the request's process has a 'Completed' ledger row for it.

    Columns: ``request_id, process_name, ts_requested, date, done``.
    """
    source = request_items_source(pending, keep=_KEEP)
    dates = (
        source.where(F.col("requested_date").isNotNull())
        .select("request_id", *_KEEP, F.col("requested_date").alias("date"))
        .distinct()
    )
    done = (
        _ledger_of(ledger, process_name)
        .where(F.col("status") == COMPLETED)
        .select(F.col("process_name").alias("_p"), F.col("extract_date").alias("_d"))
        .distinct()
    )
    joined = dates.join(done, (dates["process_name"] == done["_p"]) & (dates["date"] == done["_d"]), "left")
    return joined.select("request_id", *_KEEP, "date", F.col("_d").isNotNull().alias("done"))


def script_invalid_counts(pending: DataFrame) -> DataFrame:
    """Per request, the invalid date elements (plus one for unreadable or array-less info)."""
    source = request_items_source(pending)
    return (
        source.where(F.col("requested_date").isNull())
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("invalid"))
    )


def script_dates_to_fetch(request_dates: DataFrame) -> DataFrame:
    return request_dates.where(~F.col("done")).select("date").distinct()


def script_request_counts(pending: DataFrame, request_dates: DataFrame, classified: DataFrame) -> DataFrame:
    """Per pending request: ``process_name, request_id, dates_skipped, dates_fetched,
    dates_failed, status`` with status 'Completed' or 'Failed: N'."""
    outcome = classified.select("date", F.col("status").alias("_outcome"))
    per_date = request_dates.join(outcome, "date", "left")
    counts = per_date.groupBy("request_id").agg(
        F.count_if(F.col("done")).alias("dates_skipped"),
        F.count_if(~F.col("done")).alias("dates_fetched"),
        F.count_if(~F.col("done") & (F.coalesce(F.col("_outcome"), F.lit(FAILED)) == FAILED)).alias("_fetch_failed"),
    )
    invalid = script_invalid_counts(pending)
    out = (
        pending.select(F.col("id").alias("request_id"), "process_name")
        .join(counts, "request_id", "left")
        .join(invalid, "request_id", "left")
        .select(
            "process_name",
            "request_id",
            F.coalesce("dates_skipped", F.lit(0)).cast("bigint").alias("dates_skipped"),
            F.coalesce("dates_fetched", F.lit(0)).cast("bigint").alias("dates_fetched"),
            (F.coalesce("_fetch_failed", F.lit(0)) + F.coalesce("invalid", F.lit(0))).cast("bigint").alias("dates_failed"),
        )
    )
    return out.withColumn("status", _verdict_text(F.col("dates_failed")))


def ledger_after_script(
    ledger: DataFrame, request_dates: DataFrame, classified: DataFrame, run_ts: datetime
) -> DataFrame:
    """The whole ledger after a script-rule pass, keyed by process and date.

    Every ledger row of a fetched ``(process, date)`` takes the outcome (and the
    run time when 'Completed'). A fetched ``(process, date)`` without rows is
    inserted once, under the lowest pending request id asking for it, with
    ``ts_completed`` the run time. Completed dates are not touched.
    """
    outcome = classified.select("date", F.col("status").alias("outcome"))
    fetched = (
        request_dates.where(~F.col("done"))
        .groupBy("process_name", "date")
        .agg(F.min(F.struct("request_id", "ts_requested")).alias("_owner"))
        .join(outcome, "date", "left")
        .withColumn("outcome", F.coalesce(F.col("outcome"), F.lit(FAILED)))
    )
    f = fetched.select(
        F.col("process_name").alias("_p"), F.col("date").alias("_d"), F.col("outcome").alias("_outcome")
    )
    joined = ledger.join(f, (ledger["process_name"] == f["_p"]) & (ledger["extract_date"] == f["_d"]), "left")
    touched = F.col("_outcome").isNotNull()
    updated = joined.select(
        "request_id",
        "process_name",
        "extract_date",
        F.when(touched, F.col("_outcome")).otherwise(F.col("status")).alias("status"),
        "record_count",
        "ts_requested",
        F.when(touched & (F.col("_outcome") == COMPLETED), _ts(run_ts)).otherwise(F.col("ts_completed")).alias(
            "ts_completed"
        ),
    )
    # Distinct keys (combined map-side), so a hot (process, date) is one row here.
    known = ledger.select(F.col("process_name").alias("_p"), F.col("extract_date").alias("_d")).distinct()
    new = fetched.join(known, (fetched["process_name"] == known["_p"]) & (fetched["date"] == known["_d"]), "left_anti")
    inserts = new.select(
        F.col("_owner.request_id").alias("request_id"),
        "process_name",
        F.col("date").alias("extract_date"),
        F.col("outcome").alias("status"),
        F.lit(1).alias("record_count"),
        F.col("_owner.ts_requested").alias("ts_requested"),
        _ts(run_ts).alias("ts_completed"),
    )
    return updated.unionByName(inserts)


def requests_after_script(requests: DataFrame, counts: DataFrame, run_ts: datetime) -> DataFrame:
    """The whole request table with script verdicts ('Completed' / 'Failed: N') written."""
    return requests_after(
        requests, counts.select("request_id", F.col("status").alias("request_status")), run_ts
    )
