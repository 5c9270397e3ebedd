"""Column -> Column helpers shared by the models and the control-table jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Status written for a date the ledger does not know.
UNTRACKED = "Untracked"
COMPLETED = "Completed"
FAILED = "Failed"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- arithmetic


def diff_values(a: ColumnOrName, b: ColumnOrName | None = None) -> Column:
    """``a - b``, with ``b`` defaulting to 0."""
    return _col(a) - (F.lit(0) if b is None else _col(b))


def _guarded(prev: Column, value: Column, on_zero: str, what: str) -> Column:
    if on_zero == "null":
        return F.when(prev == 0, F.lit(None).cast("double")).otherwise(value)
    if on_zero == "error":
        # An explicit error keeps the behaviour independent of the ANSI setting.
        return F.when(prev == 0, F.raise_error(F.lit(f"{what}: division by a zero previous value"))).otherwise(value)
    raise ValueError(f"on_zero must be 'error' or 'null', not {on_zero!r}")


def percent_diff(prev: ColumnOrName, curr: ColumnOrName, on_zero: str = "error") -> Column:
    """``((prev - curr) / prev) * 100``: the weekly change, signed from the previous value."""
    p, c = _col(prev), _col(curr)
    return _guarded(p, ((p - c) / p) * 100, on_zero, "percent_diff")


def percent_change(prev: ColumnOrName, curr: ColumnOrName, on_zero: str = "error") -> Column:
    """``((curr - prev) / prev) * 100``: the daily change, signed from the current value."""
    p, c = _col(prev), _col(curr)
    return _guarded(p, ((c - p) / p) * 100, on_zero, "percent_change")


def round_values(c: ColumnOrName, scale: int = 2) -> Column:
    """Round halves away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(c), scale)


def slope_label(diff: ColumnOrName) -> Column:
    """'INCREASE' when previous minus current is positive, 'DECREASE' when negative, else 'SAME'.

    A falling rate is an 'INCREASE' (of the previous value over the current one);
    a NULL difference is 'SAME'.
    """
    d = _col(diff)
    return F.when(d > 0, F.lit("INCREASE")).when(d < 0, F.lit("DECREASE")).otherwise(F.lit("SAME"))


# --------------------------------------------------------------------- dates


def week_start(d: ColumnOrName) -> Column:
    """The Monday on or before a date, as a date."""
    return F.trunc(_col(d), "week")


def format_date(d: ColumnOrName) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")


def week_label(prev_week: ColumnOrName, curr_week: ColumnOrName) -> Column:
    """``yyyy-MM-dd/yyyy-MM-dd``, previous week first; NULL if either side is NULL."""
    return F.concat(format_date(prev_week), F.lit("/"), format_date(curr_week))


def strict_date(text: ColumnOrName) -> Column:
    """The date held by a strict ``yyyy-MM-dd`` calendar-date text, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def ntz(value: datetime) -> Column:
    """A zone-less timestamp literal with exactly this wall clock.

    Built from text, so it does not pass through the Python process's or the
    session's time zone (a plain ``lit(datetime)`` is a zoned timestamp).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def instant_to_utc_ntz(ts: ColumnOrName) -> Column:
    """A zoned instant (such as a file time) as its UTC wall clock, without zone.

    Exact to the microsecond and independent of the session time zone.
    """
    micros = F.unix_micros(_col(ts))
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + micros * F.expr("interval '0.000001' second")


# ---------------------------------------------------------------------- JSON


def parse_json(text: ColumnOrName) -> Column:
    """The text as a VARIANT, or NULL when it is NULL or not exactly one JSON value.

    The parser ignores what follows a value. Within an array and within an object, nothing
    but one value can stand alone. A document that repeats a key counts as unreadable.
    """
    text = _col(text)
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    # Taken from the object, so that the text is not parsed a third time.
    return F.when(F.size(items) == 1, F.try_variant_get(in_object, "$.v", "variant"))


def json_success(text: ColumnOrName) -> Column:
    """Top-level ``success`` of a JSON document: True/False when it is a JSON boolean, else NULL."""
    flag = F.try_variant_get(parse_json(text), "$.success", "variant")
    # As JSON text a boolean has no quotes. Naming the flag once parses the document once.
    return F.create_map(F.lit("true"), F.lit(True), F.lit("false"), F.lit(False))[F.to_json(flag)]


def request_dates_array(info: ColumnOrName) -> Column:
    """The request's date array as ``array<variant>``: ``$.dates``, else ``$.ADDITIONAL_INFO.dates``.

    NULL when the info is NULL, not JSON, or holds neither array.
    """
    v = parse_json(info)
    return F.coalesce(
        F.try_variant_get(v, "$.dates", "array<variant>"),
        F.try_variant_get(v, "$.ADDITIONAL_INFO.dates", "array<variant>"),
    )


def element_text(e: ColumnOrName) -> Column:
    """A JSON array element as text, untrimmed; NULL for a JSON null."""
    return F.variant_get(_col(e), "$", "string")


def element_date(e: ColumnOrName) -> Column:
    """A JSON array element as a date when it is a string holding a strict calendar date."""
    e = _col(e)
    return F.when(F.schema_of_variant(e) == "STRING", strict_date(element_text(e)))


# ------------------------------------------------------------------- control


def default_status(status: ColumnOrName) -> Column:
    """A missing ledger status reads as 'Untracked'."""
    return F.coalesce(_col(status), F.lit(UNTRACKED))


def payload_name(d: ColumnOrName) -> Column:
    return F.concat(format_date(d), F.lit(".json"))


def error_name(d: ColumnOrName) -> Column:
    return F.concat(format_date(d), F.lit(".err"))


def date_url(base_url: str, d: ColumnOrName) -> Column:
    """The rate-service address for one date. The access key is added by the fetcher, never here."""
    return F.concat(F.lit(base_url), F.lit("?date="), format_date(d))
