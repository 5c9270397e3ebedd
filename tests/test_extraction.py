"""Extraction passes on small hand-built control tables."""

from datetime import date, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fxloom.operators import extraction as ex
from fxloom.operators import requests as rq
from fxloom.plans.extraction import _write_by_date, extract_retry_rounds, read_payloads, run_script_pass, run_workflow_pass
from fxloom.schemas import FLAGSHIP_PROCESS, LEDGER, REQUESTS, RESPONSES

RUN_TS = datetime(2026, 3, 1, 6, 0)
TS_REQ = datetime(2026, 2, 1, 8, 0)
D1, D2, D3, D4 = date(2025, 7, 1), date(2025, 7, 2), date(2025, 7, 3), date(2025, 7, 4)
OTHER = "Some Other Process"


def _info(*dates):
    return '{"dates": [' + ", ".join(f'"{d.isoformat()}"' for d in dates) + "]}"


def _good(d):
    return f'{{"success": true, "date": "{d.isoformat()}", "quotes": {{"USDMXN": 18.5}}}}'


@pytest.fixture
def tables(spark):
    requests = spark.createDataFrame(
        [
            (1, FLAGSHIP_PROCESS, "Failed: 1", _info(D1, D2), TS_REQ, None),
            (2, FLAGSHIP_PROCESS, "Requested", _info(D1, D2, D3), TS_REQ, None),
            (3, FLAGSHIP_PROCESS, "Requested", _info(D3, D4), TS_REQ, None),
            (4, FLAGSHIP_PROCESS, "Requested", '{"dates": []}', TS_REQ, None),
            (5, OTHER, "Requested", _info(D4), TS_REQ, None),
        ],
        REQUESTS,
    )
    ledger = spark.createDataFrame(
        [
            (1, FLAGSHIP_PROCESS, D1, "Completed", 1, TS_REQ, datetime(2026, 2, 2)),
            (1, FLAGSHIP_PROCESS, D2, "Failed", 1, TS_REQ, None),
        ],
        LEDGER,
    )
    responses = spark.createDataFrame(
        [
            (D2, 200, _good(D2), TS_REQ),
            (D3, 200, _good(D3), TS_REQ),
            (D4, 500, "<html>server error</html>", TS_REQ),
        ],
        RESPONSES,
    )
    return requests, ledger, responses


def _fetch(responses, calls):
    def fetch(dates):
        calls.append(dates)
        return ex.recorded_answers(dates, responses)

    return fetch


def test_workflow_pass_by_hand(spark, tables, tmp_path):
    requests, ledger, responses = tables
    calls = []
    result = run_workflow_pass(spark, requests, ledger, _fetch(responses, calls), str(tmp_path / "run"), RUN_TS)
    verdicts = {r.id: r.status for r in result.requests.collect()}
    assert verdicts == {1: "Failed: 1", 2: "Completed", 3: "Failed", 4: "Completed", 5: "Requested"}
    rows = sorted(
        (r.request_id, r.extract_date, r.status, r.ts_completed) for r in result.ledger.collect()
    )
    assert rows == [
        (1, D1, "Completed", datetime(2026, 2, 2)),
        (1, D2, "Failed", None),
        (2, D3, "Completed", RUN_TS),
        (3, D3, "Completed", RUN_TS),
        (3, D4, "Failed", RUN_TS),
    ]
    # each distinct date is fetched once, whatever asks for it
    assert sorted(r.date for r in result.answers.collect()) == [D2, D3, D4]
    payloads = spark.read.text(str(tmp_path / "run" / "payloads"))
    assert sorted(str(r.date) for r in payloads.select("date").collect()) == ["2025-07-02", "2025-07-03"]


def test_script_pass_by_hand(spark, tables, tmp_path):
    requests, ledger, responses = tables
    result = run_script_pass(spark, requests, ledger, _fetch(responses, []), str(tmp_path / "run"), RUN_TS)
    verdicts = {r.id: r.status for r in result.requests.collect()}
    assert verdicts == {1: "Completed", 2: "Completed", 3: "Failed: 1", 4: "Completed", 5: "Requested"}
    rows = sorted((r.request_id, r.extract_date, r.status) for r in result.ledger.collect())
    assert rows == [
        (1, D1, "Completed"),
        (1, D2, "Completed"),
        (2, D3, "Completed"),
        (3, D4, "Failed"),
    ]
    counts = {r.request_id: (r.dates_skipped, r.dates_fetched, r.dates_failed, r.status) for r in result.counts.collect()}
    assert counts[1] == (1, 1, 0, "Completed")
    assert counts[3] == (0, 2, 1, "Failed: 1")
    assert counts[4] == (0, 0, 0, "Completed")


def test_second_script_pass_never_refetches_completed_dates(spark, tables, tmp_path):
    requests, ledger, responses = tables
    first = run_script_pass(spark, requests, ledger, _fetch(responses, []), str(tmp_path / "a"), RUN_TS)
    calls = []
    second = run_script_pass(spark, first.requests, first.ledger, _fetch(responses, calls), str(tmp_path / "b"), RUN_TS)
    fetched = sorted(r.date for r in calls[0].collect())
    assert fetched == [D4]
    assert {r.id: r.status for r in second.requests.collect()}[3] == "Failed: 1"


def test_no_successful_date_gives_no_payloads(spark, tables, tmp_path):
    none = ex.payload_records(ex.classify_answers(tables[2].where("http_status = 500").withColumnRenamed("request_date", "date")))
    _write_by_date(none.select("date", "payload"), str(tmp_path / "payloads"), "text")
    assert read_payloads(spark, str(tmp_path / "payloads")).collect() == []


def test_no_pending_request_writes_nothing(spark, tables, tmp_path):
    requests, ledger, responses = tables
    done = requests.withColumn("status", F.lit("Completed"))
    assert run_workflow_pass(spark, done, ledger, _fetch(responses, []), str(tmp_path / "r"), RUN_TS) is None
    assert not (tmp_path / "r").exists()


def test_invalid_dates_fail_only_their_request(spark):
    requests = spark.createDataFrame(
        [
            (7, FLAGSHIP_PROCESS, "Requested", '{"dates": ["2026-02-30", " 2026-04-01", null, 5]}', TS_REQ, None),
            (8, FLAGSHIP_PROCESS, "Requested", "dates=2026-01-01", TS_REQ, None),  # not JSON
            (9, FLAGSHIP_PROCESS, "Requested", '{"ADDITIONAL_INFO": {"dates": ["2026-01-01", "2026-01-01"]}}', TS_REQ, None),
        ],
        REQUESTS,
    )
    problems = {r.id: (r.problem, r.bad_value) for r in rq.validate_requests(requests).collect()}
    assert problems == {7: ("bad_date", "2026-02-30"), 8: ("not_json", None)}
    elements = rq.request_date_elements(requests).where("request_id = 7").orderBy("pos").collect()
    assert [(e.pos, e.date_text, e.requested_date) for e in elements] == [
        (0, "2026-02-30", None), (1, " 2026-04-01", None), (2, None, None), (3, "5", None)
    ]
    ledger = spark.createDataFrame([], LEDGER)
    items = ex.plan_work_items(requests, ledger)
    by_request = {}
    for r in items.collect():
        by_request.setdefault(r.request_id, []).append((r.date, r.initial_status, r.action))
    assert len(by_request[7]) == 4 and all(a == "reject" for _, _, a in by_request[7])
    assert by_request[8] == [(None, None, "reject")]
    assert sorted(by_request[9]) == [(date(2026, 1, 1), "Untracked", "fetch")] * 2


def test_classification_needs_a_json_boolean_true(spark):
    answers = spark.createDataFrame(
        [
            (D1, 200, '{"success": true}'),
            (D2, 200, '{"success": "true"}'),
            (D3, 200, '{"success": true'),
            (D4, None, None),
            (date(2025, 7, 5), 429, '{"success": true}'),
            (date(2025, 7, 6), 200, '{"quotes": {}}'),
        ],
        "date date, http_status int, body string",
    )
    got = {r.date: (r.status, r.error_text) for r in ex.classify_answers(answers).collect()}
    assert got[D1] == ("Completed", None)
    assert got[D2] == ("Failed", '{"success": "true"}')
    assert got[D3][0] == "Failed"
    assert got[D4] == ("Failed", None)
    assert got[date(2025, 7, 5)][0] == "Failed"
    assert got[date(2025, 7, 6)][0] == "Failed"


def test_expand_copies_is_exact_across_chunks(spark):
    df = spark.createDataFrame([(k, n) for k, n in enumerate([1, 2, 3, 4, 7, 10])], "k int, n long")
    out = ex.expand_copies(df, "n", ["k"], chunk=3)
    got = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {0: 1, 1: 2, 2: 3, 3: 4, 4: 7, 5: 10}
    assert out.columns == ["k"]


def test_live_fetch_runs_on_executors_and_keeps_failures(spark, tmp_path):
    # A made-up stand-in for the rate service: odd days answer, even days raise.
    def fetcher(day):
        if int(day[-2:]) % 2 == 0:
            raise RuntimeError("service unavailable")
        return 200, '{"success": true, "date": "%s"}' % day

    dates = spark.createDataFrame([(date(2025, 7, d),) for d in range(1, 7)], "date date")
    got = {r.date.day: (r.http_status, r.body is not None) for r in ex.live_answers(dates, fetcher, 3, str(tmp_path)).collect()}
    assert got == {1: (200, True), 2: (None, False), 3: (200, True), 4: (None, False), 5: (200, True), 6: (None, False)}


def test_a_fetch_that_runs_again_calls_only_for_missing_dates(spark, tmp_path):
    # A made-up service that notes its calls in a file and takes the task down until it is mended.
    calls, mended = tmp_path / "calls", tmp_path / "mended"

    def fetcher(day):
        if day == "2025-07-04" and not mended.exists():
            raise SystemExit
        with calls.open("a") as notes:
            notes.write(f"{day}\n")
        return 200, day

    dates = spark.createDataFrame([(date(2025, 7, d),) for d in range(1, 7)], "date date").coalesce(1)
    fetch = lambda: ex.live_answers(dates, fetcher, 1, f"{tmp_path}/answers").collect()
    with pytest.raises(PythonException):
        fetch()
    mended.touch()
    assert {r.body for r in fetch()} == {f"2025-07-0{d}" for d in range(1, 7)}
    assert sorted(calls.read_text().split()) == [f"2025-07-0{d}" for d in range(1, 7)]


def test_retry_rounds_end_although_a_date_has_no_usable_status(spark, tables, tmp_path):
    """Every pass adds a ledger row for a date whose rows, stored by an earlier request, say NULL or 'Untracked'; a failing request stays pending."""
    requests, ledger, responses = tables
    unclear = [(99, FLAGSHIP_PROCESS, D4, None, 1, TS_REQ, None), (99, FLAGSHIP_PROCESS, D4, "Untracked", 1, TS_REQ, None)]
    requests.write.parquet(f"{tmp_path}/fx_requests.parquet")
    ledger.unionByName(spark.createDataFrame(unclear, LEDGER)).write.parquet(f"{tmp_path}/fx_extracted_dates.parquet")
    responses.write.parquet(f"{tmp_path}/fx_api_responses.parquet")
    rounds = extract_retry_rounds(spark, str(tmp_path), RUN_TS).orderBy("round").collect()
    assert [(r.round, r.still_pending) for r in rounds] == [(1, 1), (2, 1)]
    assert rounds[1].items > 2
