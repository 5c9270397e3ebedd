"""Extraction passes as jobs: select pending requests, fetch, record outcomes.

A pass writes, in this order, under its run folder:

1. ``items``    the work items it planned (its record of what it decided);
2. ``answers``  one service answer per distinct date, stored *once* before any
                use, because a recomputed fetch would call the service again;
3. ``payloads`` successful bodies as text files partitioned by date, a later
                fetch of a date replacing the earlier file (dynamic overwrite);
4. ``errors``   failed answers, partitioned by date the same way;
5. ``ledger``   the complete new ledger (a new version, never an in-place edit);
6. ``requests`` the complete new request table, written after the ledger.

If a run stops between 5 and 6 the requests stay pending and the rerun reads
the new ledger, so it refetches no completed date.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.operators import extraction as ex
from fxloom.operators import requests as rq
from fxloom.schemas import DEFAULT_RUN_TS, FLAGSHIP_PROCESS, LEDGER, REQUESTS
from fxloom.session import new_work_dir
from fxloom.sources.sinks import VersionedTable
from fxloom.sources.tables import read_table

# Fetch step: distinct dates -> (date, http_status, body).
FetchStep = Callable[[DataFrame], DataFrame]

DEFAULT_BASE_URL = "https://rates.example.invalid/historical"

_ERRORS_SCHEMA = "error_name string, http_status int, body string, date date"


@dataclass
class PassResult:
    """What one pass stored, read back from storage."""

    items: DataFrame
    answers: DataFrame
    ledger: DataFrame
    requests: DataFrame
    counts: DataFrame | None = None


def _write_by_date(df: DataFrame, path: str, fmt: str) -> None:
    # Cluster each date's rows into one task: one file per date folder instead of
    # one per task and date.
    (
        df.repartition("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .format(fmt)
        .save(path)
    )


def _land(answers: DataFrame, run_dir: str) -> None:
    payloads = ex.payload_records(answers).select("date", "payload")
    _write_by_date(payloads, f"{run_dir}/payloads", "text")
    _write_by_date(ex.error_records(answers), f"{run_dir}/errors", "parquet")


def run_workflow_pass(
    spark: SparkSession,
    requests: DataFrame,
    ledger: DataFrame,
    fetch: FetchStep,
    run_dir: str,
    run_ts: datetime,
    process_name: str | None = FLAGSHIP_PROCESS,
) -> PassResult | None:
    """One pass by the workflow rules. Returns ``None`` (and writes nothing) when no
    request is pending. ``process_name=None`` serves every process at once."""
    pending = rq.pending_by_status(requests, process_name)
    if pending.isEmpty():
        return None
    items = VersionedTable(spark, f"{run_dir}/items").write(ex.plan_work_items(pending, ledger, process_name))
    answers = VersionedTable(spark, f"{run_dir}/answers").write(ex.classify_answers(fetch(ex.dates_to_fetch(items))))
    _land(answers, run_dir)
    finished = ex.finish_items(items, answers)
    new_ledger = VersionedTable(spark, f"{run_dir}/ledger").write(ex.ledger_after_workflow(ledger, finished, run_ts))
    verdicts = ex.request_verdicts(pending, finished)
    new_requests = VersionedTable(spark, f"{run_dir}/requests").write(ex.requests_after(requests, verdicts, run_ts))
    return PassResult(finished, answers, new_ledger, new_requests)


def run_script_pass(
    spark: SparkSession,
    requests: DataFrame,
    ledger: DataFrame,
    fetch: FetchStep,
    run_dir: str,
    run_ts: datetime,
    process_name: str | None = FLAGSHIP_PROCESS,
) -> PassResult | None:
    """One pass by the sequential script's rules (prefix match, done dates untouched,
    one ledger row per process and date, 'Failed: N'). ``None`` when nothing is pending."""
    pending = rq.pending_by_prefix(requests, process_name)
    if pending.isEmpty():
        return None
    dates = VersionedTable(spark, f"{run_dir}/items").write(ex.script_request_dates(pending, ledger, process_name))
    answers = VersionedTable(spark, f"{run_dir}/answers").write(
        ex.classify_answers(fetch(ex.script_dates_to_fetch(dates)))
    )
    _land(answers, run_dir)
    counts = ex.script_request_counts(pending, dates, answers)
    new_ledger = VersionedTable(spark, f"{run_dir}/ledger").write(ex.ledger_after_script(ledger, dates, answers, run_ts))
    new_requests = VersionedTable(spark, f"{run_dir}/requests").write(
        ex.requests_after_script(requests, counts, run_ts)
    )
    return PassResult(dates, answers, new_ledger, new_requests, counts=counts)


# ------------------------------------------------------------------- jobs


def _tables(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "fx_requests"),
        read_table(spark, tables_dir, "fx_extracted_dates"),
        read_table(spark, tables_dir, "fx_api_responses"),
    )


def _replay(responses: DataFrame) -> FetchStep:
    return lambda dates: ex.recorded_answers(dates, responses)


def _planned(spark: SparkSession, tables_dir: str, process_name: str | None = FLAGSHIP_PROCESS):
    requests, ledger, responses = _tables(spark, tables_dir)
    pending = rq.pending_by_status(requests, process_name)
    items = ex.plan_work_items(pending, ledger, process_name)
    return requests, ledger, responses, pending, items


def _finished(spark: SparkSession, tables_dir: str):
    requests, ledger, responses, pending, items = _planned(spark, tables_dir)
    answers = ex.classify_answers(ex.recorded_answers(ex.dates_to_fetch(items), responses))
    return requests, ledger, pending, ex.finish_items(items, answers)


def pending_by_status(spark: SparkSession, tables_dir: str, statuses=rq.DEFAULT_STATUSES) -> DataFrame:
    """Flagship requests whose status is exactly one of ``statuses``."""
    return rq.pending_by_status(read_table(spark, tables_dir, "fx_requests"), FLAGSHIP_PROCESS, statuses)


def pending_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship requests the sequential extractor retries: ``id`` and ``additional_info``."""
    return rq.pending_by_prefix(read_table(spark, tables_dir, "fx_requests")).select("id", "additional_info")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose date list is unusable, with the first problem found."""
    return rq.validate_requests(read_table(spark, tables_dir, "fx_requests"))


def explode_request_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request's date elements as rows, marking unparseable ones."""
    return rq.request_date_elements(read_table(spark, tables_dir, "fx_requests"))


def plan_work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: the pass's work items and whether each is skipped, fetched or rejected."""
    return _planned(spark, tables_dir)[4].select("request_id", "date", "initial_status", "action")


def fetch_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded answer of each date the pass would fetch."""
    _, _, responses, _, items = _planned(spark, tables_dir)
    return ex.recorded_answers(ex.dates_to_fetch(items), responses)


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded answer classified 'Completed' or 'Failed', with failure text."""
    responses = read_table(spark, tables_dir, "fx_api_responses")
    return ex.classify_answers(responses.select("request_date", F.col("request_date").alias("date"), "http_status", "body")).select(
        "request_date", "status", "error_text"
    )


def _fetched_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, responses, _, items = _planned(spark, tables_dir)
    return ex.classify_answers(ex.recorded_answers(ex.dates_to_fetch(items), responses))


def land_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the pass's successful answers as payload files by date; returns them."""
    run_dir = new_work_dir(spark, "land_payloads")
    payloads = ex.payload_records(_fetched_answers(spark, tables_dir)).select("date", "payload")
    _write_by_date(payloads, f"{run_dir}/payloads", "text")
    return read_payloads(spark, f"{run_dir}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Payload files written by a pass: ``(date, payload_name, payload)``; none if no date succeeded."""
    files = spark.read.text(path, wholetext=True)
    if "date" not in files.columns:  # no date folder was written
        return spark.createDataFrame([], "date date, payload_name string, payload string")
    return files.select(
        F.col("date").cast("date").alias("date"),
        F.concat(F.date_format(F.col("date").cast("date"), "yyyy-MM-dd"), F.lit(".json")).alias("payload_name"),
        F.regexp_replace("value", "\n$", "").alias("payload"),
    )


def land_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the pass's failed answers as error records by date; returns them."""
    run_dir = new_work_dir(spark, "land_errors")
    _write_by_date(ex.error_records(_fetched_answers(spark, tables_dir)), f"{run_dir}/errors", "parquet")
    stored = spark.read.schema(_ERRORS_SCHEMA).parquet(f"{run_dir}/errors")
    return stored.select(F.col("date").cast("date").alias("date"), "error_name", "http_status", "body")


def date_addresses(spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Service address and payload/error names of each date to fetch."""
    items = _planned(spark, tables_dir)[4]
    return ex.date_addresses(ex.dates_to_fetch(items), base_url)


def ledger_insert(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Ledger rows the pass inserts for dates that had none."""
    return ex.ledger_inserts(_finished(spark, tables_dir)[3], run_ts)


def ledger_update(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The whole ledger after the pass."""
    _, ledger, _, finished = _finished(spark, tables_dir)
    return ex.ledger_after_workflow(ledger, finished, run_ts)


def request_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending request's verdict."""
    _, _, pending, finished = _finished(spark, tables_dir)
    return ex.request_verdicts(pending, finished)


def request_finalize(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The whole request table after the pass."""
    requests, _, pending, finished = _finished(spark, tables_dir)
    return ex.requests_after(requests, ex.request_verdicts(pending, finished), run_ts)


def request_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending request, fetched successes and failures and the counted verdict."""
    _, _, pending, finished = _finished(spark, tables_dir)
    return ex.failure_counts(pending, finished)


def dates_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending request, its dates by initial and by final status."""
    _, _, pending, finished = _finished(spark, tables_dir)
    return ex.dates_by_status(pending, finished)


def _items_out(result: PassResult | None, spark: SparkSession, with_process: bool) -> DataFrame:
    cols = (["process_name"] if with_process else []) + ["request_id", "date", "initial_status", "status"]
    if result is None:
        schema = ", ".join(
            (["process_name string"] if with_process else [])
            + ["request_id bigint", "date date", "initial_status string", "status string"]
        )
        return spark.createDataFrame([], schema)
    return result.items.select(*cols)


def extract_cycle(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One full workflow pass for the flagship process; returns its items."""
    requests, ledger, responses = _tables(spark, tables_dir)
    result = run_workflow_pass(
        spark, requests, ledger, _replay(responses), new_work_dir(spark, "extract_cycle"), run_ts
    )
    return _items_out(result, spark, with_process=False)


def extract_cycle_all_processes(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One full workflow pass for every process at once; returns its items."""
    requests, ledger, responses = _tables(spark, tables_dir)
    result = run_workflow_pass(
        spark, requests, ledger, _replay(responses), new_work_dir(spark, "extract_cycle_all"), run_ts, None
    )
    return _items_out(result, spark, with_process=True)


_COUNTS_SCHEMA = "process_name string, request_id bigint, dates_skipped bigint, dates_fetched bigint, dates_failed bigint, status string"


def extract_cycle_once(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One full script-rule pass for the flagship process; returns per-request counts."""
    requests, ledger, responses = _tables(spark, tables_dir)
    result = run_script_pass(spark, requests, ledger, _replay(responses), new_work_dir(spark, "extract_once"), run_ts)
    counts = spark.createDataFrame([], _COUNTS_SCHEMA) if result is None else result.counts
    return counts.drop("process_name")


def extract_cycle_once_all_processes(
    spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """One full script-rule pass for every process; returns per-request counts."""
    requests, ledger, responses = _tables(spark, tables_dir)
    result = run_script_pass(
        spark, requests, ledger, _replay(responses), new_work_dir(spark, "extract_once_all"), run_ts, None
    )
    return spark.createDataFrame([], _COUNTS_SCHEMA) if result is None else result.counts


def _content(table: DataFrame, *columns: str) -> tuple:
    """Equal for tables that hold the same distinct values of ``columns``."""
    values = table.select(*columns).distinct()
    return tuple(values.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first())


def extract_retry_rounds(
    spark: SparkSession,
    tables_dir: str,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Daily passes until no flagship request is pending, each fed the tables the
    previous one wrote. Stops early only when a pass leaves every request's status and the statuses of
    every process and date in the ledger as they were: recorded answers never change, so no later pass would
    differ. How often a status is stored doesn't count, since a date without a usable status gets
    one more ledger row on every pass. Returns one summary row per pass."""
    requests, ledger, responses = _tables(spark, tables_dir)
    root = new_work_dir(spark, "extract_retry_rounds")
    fetch = _replay(responses)
    summaries = []
    previous = None
    for n in count(1):
        result = run_workflow_pass(spark, requests, ledger, fetch, f"{root}/round{n}", run_ts)
        if result is None:
            break
        stats = result.items.agg(
            F.countDistinct("request_id").alias("pending_requests"),
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.col("status") == "Completed").alias("items_completed"),
            F.count_if(F.col("status") == "Failed").alias("items_failed"),
        ).first()
        still = result.requests.where(
            (F.col("process_name") == FLAGSHIP_PROCESS) & F.col("status").isin(*rq.DEFAULT_STATUSES)
        ).count()
        summary = {"round": n, **stats.asDict(), "still_pending": still}
        summaries.append(summary)
        requests = result.requests.select(*[f.name for f in REQUESTS.fields])
        ledger = result.ledger.select(*[f.name for f in LEDGER.fields])
        statuses = (_content(requests, "id", "status"), _content(ledger, "process_name", "extract_date", "status"))
        if summary["still_pending"] == 0 or statuses == previous:
            break
        previous = statuses
    schema = "round int, pending_requests bigint, items bigint, items_completed bigint, items_failed bigint, still_pending bigint"
    rows = [
        (s["round"], s["pending_requests"], s["items"], s["items_completed"], s["items_failed"], s["still_pending"])
        for s in summaries
    ]
    return spark.createDataFrame(rows, schema)
