"""Request queue: selection of pending requests and their date lists.

A request's ``additional_info`` is JSON holding its dates at ``$.dates`` or, in
older rows, ``$.ADDITIONAL_INFO.dates``. Parsing is done once per request with
Spark's VARIANT functions; the elements then become rows with ``posexplode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.scalar import element_date, element_text, parse_json, request_dates_array
from fxloom.schemas import FLAGSHIP_PROCESS

DEFAULT_STATUSES = ("Requested", "Failed")


def _process_filter(process_name: str | None):
    return F.lit(True) if process_name is None else (F.col("process_name") == F.lit(process_name))


def pending_by_status(
    requests: DataFrame,
    process_name: str | None = FLAGSHIP_PROCESS,
    statuses: Sequence[str] = DEFAULT_STATUSES,
) -> DataFrame:
    """Requests of one process (``None``: every process) whose status is one of ``statuses``.

    Matching is exact: case, surrounding spaces and ``'Failed: N'`` do not match,
    and a NULL status or process never matches. The predicate reaches the scan.
    """
    return requests.where(_process_filter(process_name) & F.col("status").isin(list(statuses)))


def pending_by_prefix(requests: DataFrame, process_name: str | None = FLAGSHIP_PROCESS) -> DataFrame:
    """Requests the sequential extractor retries: status 'Requested' or beginning with 'Failed'.

    Case-sensitive, so 'failed: 3' and 'FAILED' are not pending.
    """
    status = F.col("status")
    return requests.where(
        _process_filter(process_name) & ((status == "Requested") | status.startswith("Failed"))
    )


def _elements(info):
    """``array<struct<pos, date_text, requested_date>>`` of a request's date elements."""
    return F.transform(
        request_dates_array(info),
        lambda e, i: F.struct(
            i.alias("pos"),
            element_text(e).alias("date_text"),
            element_date(e).alias("requested_date"),
        ),
    )


def request_date_elements(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of every request's date array, repeats kept.

    ``(request_id, *keep, pos, date_text, requested_date)``: ``pos`` is 0-based,
    ``date_text`` the element as text, untrimmed (NULL for a JSON null), and
    ``requested_date`` the element as a date when it is a string holding a
    strict ``yyyy-MM-dd`` calendar date. Requests without an array give no rows.
    """
    return requests.select(
        F.col("id").alias("request_id"), *keep, F.explode(_elements(F.col("additional_info"))).alias("e")
    ).select("request_id", *keep, "e.pos", "e.date_text", "e.requested_date")


def request_items_source(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per request: one row per date element, or one row with NULL ``pos`` when the
    info holds no date array (NULL, not JSON, or no ``dates``). An empty array gives none.

    Columns ``(request_id, *keep, pos, date_text, requested_date)``.
    """
    elements = _elements(F.col("additional_info"))
    missing = F.array(
        F.struct(
            F.lit(None).cast("int").alias("pos"),
            F.lit(None).cast("string").alias("date_text"),
            F.lit(None).cast("date").alias("requested_date"),
        )
    )
    return requests.select(
        F.col("id").alias("request_id"),
        *keep,
        F.explode(F.coalesce(elements, missing)).alias("e"),
    ).select("request_id", *keep, "e.pos", "e.date_text", "e.requested_date")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Requests whose ``additional_info`` cannot give a clean date list, with the first problem.

    Problems, in checking order: 'null' (no info), 'not_json', 'no_dates' (neither
    date path holds an array), 'bad_date' (an element is not a string holding a
    strict calendar date; ``bad_value`` is the first such element as text).
    Empty arrays and repeated dates are not problems.
    """
    info = F.col("additional_info")
    elements = _elements(info)
    bad = F.filter(elements, lambda e: e["requested_date"].isNull())
    problem = (
        F.when(info.isNull(), F.lit("null"))
        .when(parse_json(info).isNull(), F.lit("not_json"))
        .when(elements.isNull(), F.lit("no_dates"))
        .when(F.size(bad) > 0, F.lit("bad_date"))
    )
    return (
        requests.select(
            F.col("id"),
            "process_name",
            problem.alias("problem"),
            F.when(F.size(bad) > 0, F.element_at(bad, 1)["date_text"]).alias("bad_value"),
        )
        .where(F.col("problem").isNotNull())
        .select("id", "process_name", "problem", F.when(F.col("problem") == "bad_date", F.col("bad_value")).alias("bad_value"))
    )
