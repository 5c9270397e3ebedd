"""Landing scans, load-once appends, purge verdicts, newest documents and the file stream."""

import os
from datetime import datetime, timezone

from fxloom.operators import models, rates

GOOD = '{"success": true, "quotes": {"USDMXN": 18.5, "USDEUR": "0.9"}}'


def _doc(value):
    return '{"success": true, "quotes": {"USDMXN": %s}}' % value


def _put(root, rel, text, when):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    ts = when.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (ts, ts))


def _landing(tmp_path):
    root = str(tmp_path / "landing")
    t = datetime(2026, 3, 1, 12, 0, 0)
    _put(root, "usd-history/2026-01-01.json", GOOD, t)
    _put(root, "usd-history/2026-01-02.json", '{\n  "success": true,\n  "quotes": {"USDMXN": 17.0}\n}\n', t)
    _put(root, "usd-history/2026-01-03.json", '{"success": true, "quotes": {', t)  # truncated on purpose
    _put(root, "usd-history/2026-01-04.json", "", t)
    _put(root, "usd-history/2026-01-05.err", "<html>error</html>", t)
    _put(root, "usd-history/2026-01-06.json.part", GOOD, t)
    _put(root, "usd-history/backup/2026-01-01.json", GOOD, t)
    _put(root, "other-process/2026-01-01.json", GOOD, t)
    return root


def test_newest_successful_document_per_date(spark):
    t1, t2 = datetime(2026, 1, 2), datetime(2026, 1, 3)
    df = spark.createDataFrame(
        [
            ("p/2026-01-01.json", t1, _doc(1.0)),
            ("q/2026-01-01.json", t2, _doc(2.0)),
            ("r/2026-01-01.json", t2, _doc(3.0)),  # same time: the greater text wins
            ("s/2026-01-01.json", datetime(2026, 2, 1), '{"success": false}'),
            ("p/not-a-date.json", t2, _doc(9.0)),
            ("p/2026-01-02.json", t1, GOOD),
        ],
        "filename string, last_modified timestamp_ntz, data string",
    )
    got = {(r.pair, str(r.date_val)): (r.rate, r.updated_at) for r in rates.raw_to_long(df).collect()}
    assert got[("usdmxn", "2026-01-01")] == (3.0, t2)
    assert got[("usdmxn", "2026-01-02")] == (18.5, t1)
    assert got[("usdeur", "2026-01-02")] == (None, t1)  # a quoted string is not a number
    assert len(got) == 3


def test_later_landing_replaces_a_dates_payload(spark, tmp_path):
    from datetime import date

    from fxloom.plans.extraction import _write_by_date, read_payloads

    path = str(tmp_path / "payloads")
    first = spark.createDataFrame([(date(2026, 1, 1), _doc(1.0)), (date(2026, 1, 2), _doc(2.0))], "date date, payload string")
    _write_by_date(first, path, "text")
    second = spark.createDataFrame([(date(2026, 1, 2), _doc(3.0))], "date date, payload string")
    _write_by_date(second, path, "text")
    got = {str(r.date): (r.payload_name, r.payload) for r in read_payloads(spark, path).collect()}
    assert got == {"2026-01-01": ("2026-01-01.json", _doc(1.0)), "2026-01-02": ("2026-01-02.json", _doc(3.0))}
