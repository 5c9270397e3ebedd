"""Rate models: daily change, weekly rollup, week-over-week comparison, report.

Every model takes a series in long form ``(keys..., id, date_val, rate,
updated_at)``. ``keys`` names the series columns (``("pair",)`` for all pairs,
``()`` for a single series), so the single-pair report is the one-key case of
the all-pairs plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.scalar import (
    diff_values,
    ntz,
    percent_change,
    percent_diff,
    round_values,
    slope_label,
    week_label,
    week_start,
)
from fxloom.schemas import EMPTY_MARK, REPORT_COLUMNS, WEEKLY_MEASURES


def exact_avg(c: Column | str) -> Column:
    """Average of a double column summed exactly in decimal, so the result does not depend
    on how rows are partitioned or ordered (float sums are not associative, and an
    average on a rounding boundary would otherwise round either way).

    Where a value is NaN, infinite or beyond the decimal range, the plain average of doubles is taken."""
    value = F.col(c) if isinstance(c, str) else c
    exact = value.try_cast("decimal(38,18)")
    average = F.try_sum(exact).cast("double") / F.nullif(F.count(value), F.lit(0))
    return F.coalesce(F.when(F.count(exact) == F.count(value), average), F.avg(value))


def _closing_key() -> Column:
    # The week's closing row is its latest date; ties go to the greatest id, a NULL id
    # ranking lowest. One decimal instead of a struct, so that Spark can aggregate by hash:
    # the weekday times 10^20, which is beyond the range of ids, plus the id.
    day = F.coalesce(F.weekday("date_val"), F.lit(0)).cast("decimal(1,0)")
    lowest = F.lit("-9223372036854775809").cast("decimal(20,0)")
    return day * F.lit("100000000000000000000").cast("decimal(21,0)") + F.coalesce(F.col("id").cast("decimal(20,0)"), lowest)


def weekly_rollup(series: DataFrame, keys: Sequence[str] = ("pair",)) -> DataFrame:
    """Per series and Monday week: closing, highest and average rate, latest update.

    The closing value is the rate of the week's latest row even when it is NULL;
    max and avg skip NULLs; the average is exact (see ``exact_avg``). All four are partial aggregates, so the shuffle
    carries one row per week and map partition, not the raw rows.
    """
    return series.groupBy(*keys, week_start("date_val").alias("first_week_day")).agg(
        F.max_by("rate", _closing_key()).alias("last_weekly_value"),
        F.max("rate").alias("max_val"),
        exact_avg("rate").alias("avg_val"),
        F.max("updated_at").alias("max_updated_at"),
    )


def weekly_last_value(series: DataFrame, keys: Sequence[str] = ("pair",)) -> DataFrame:
    """Every row with its week's closing value (``last_weekly_value``) and ``first_week_day``.

    The window form of the closing value: the rate of the week's latest row
    (ties: greatest id, a NULL id lowest), NULL when that rate is NULL. The
    aggregate models use ``max_by`` instead, which needs no per-week sort.
    """
    week = week_start("date_val")
    frame = (
        Window.partitionBy(*keys, week)
        .orderBy(F.col("date_val").asc_nulls_first(), F.col("id").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return series.select(
        "*",
        week.alias("first_week_day"),
        F.last("rate", ignorenulls=False).over(frame).alias("last_weekly_value"),
    )


def _side_stats(is_side: Column, prefix: str) -> list[Column]:
    # A side is a single weekly row, so max only picks it.
    return [
        F.max(F.when(is_side, F.col("last_weekly_value"))).alias(f"{prefix}_last"),
        F.max(F.when(is_side, F.col("max_val"))).alias(f"{prefix}_max"),
        F.max(F.when(is_side, F.col("avg_val"))).alias(f"{prefix}_avg"),
        F.count_if(is_side).alias(f"{prefix}_rows"),
    ]


def weekly_comparison(
    series: DataFrame,
    run_ts: datetime,
    keys: Sequence[str] = ("pair",),
    on_zero: str = "null",
    order: bool = False,
) -> DataFrame:
    """Week-over-week comparison of closing, highest and average rate.

    One row per series and week ``curr`` whose week ``prev``, seven days earlier,
    also has rows. Differences are ``prev - curr`` and percentages
    ``((prev - curr) / prev) * 100``; ``slope`` labels the closing difference.
    ``last_updated_run`` is the latest ``updated_at`` of the current week.

    Plan: the rows are rolled up by week first. Each of the few weekly rows then feeds its
    own week as the current side and the following week as the previous side, so a second,
    small aggregation yields both sides of every comparison without a self-join.

    ``on_zero`` chooses what a zero previous value gives: ``'error'`` or ``'null'``.
    """
    # A row without a date has no week, so it can never meet the seven-day offset.
    weekly = weekly_rollup(series.where(F.col("date_val").isNotNull()), keys)
    fed = weekly.select("*", F.explode(F.array(F.lit(0), F.lit(7))).alias("offset")).select(
        "*",
        (F.col("offset") == 0).alias("is_curr"),
        F.date_add("first_week_day", F.col("offset")).alias("curr_first_week_day"),
    )
    is_curr = F.col("is_curr")
    weeks = (
        fed.groupBy(*keys, "curr_first_week_day")
        .agg(
            *_side_stats(is_curr, "curr"),
            *_side_stats(~is_curr, "prev"),
            F.max(F.when(is_curr, F.col("max_updated_at"))).alias("last_updated_run"),
        )
        .where((F.col("curr_rows") > 0) & (F.col("prev_rows") > 0))
    )
    measures: list[Column] = []
    for m in ("last", "max", "avg"):
        curr, prev = F.col(f"curr_{m}"), F.col(f"prev_{m}")
        measures += [
            curr.alias(f"curr_{m}_val"),
            prev.alias(f"prev_{m}_val"),
            diff_values(prev, curr).alias(f"diff_{m}_val"),
            percent_diff(prev, curr, on_zero).alias(f"percentage_diff_{m}_val"),
        ]
    prev_week = F.date_sub("curr_first_week_day", 7)
    out = weeks.select(
        *keys,
        week_label(prev_week, "curr_first_week_day").alias("week_comparison_text"),
        prev_week.alias("prev_first_week_day"),
        "curr_first_week_day",
        *measures,
        slope_label(F.col("prev_last") - F.col("curr_last")).alias("slope"),
        "last_updated_run",
        ntz(run_ts).alias("run_timestamp"),
    )
    if order:
        out = out.orderBy(*keys, "prev_first_week_day")
    return out


def weekly_report(comparison: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The comparison with its twelve measures rounded to two decimals (halves away
    from zero) and the audit columns dropped. ``slope`` keeps its unrounded origin."""
    cols = [
        round_values(c).alias(c) if c in WEEKLY_MEASURES else F.col(c)
        for c in REPORT_COLUMNS
    ]
    return comparison.select(*keys, *cols)


def daily_change(
    series: DataFrame, keys: Sequence[str] = ("pair",), on_zero: str = "null"
) -> DataFrame:
    """Percent change between each day and the calendar day before it.

    An inner equi-join on the exact one-day offset: the first day and a day after
    a gap get no row, and repeated dates multiply rows. ``prc_change`` is
    ``round(((rate - prev_rate) / prev_rate) * 100, 2)``.
    """
    cur = series.select(*keys, "date_val", "rate")
    prev = series.select(
        *[F.col(k).alias(f"_prev_{k}") for k in keys],
        F.col("date_val").alias("prev_date"),
        F.col("rate").alias("prev_rate"),
        F.date_add("date_val", 1).alias("_next_date"),
    )
    cond = [cur["date_val"] == prev["_next_date"]] + [cur[k] == prev[f"_prev_{k}"] for k in keys]
    return cur.join(prev, cond, "inner").select(
        *[cur[k] for k in keys],
        "prev_date",
        cur["date_val"],
        "prev_rate",
        cur["rate"],
        round_values(percent_change(F.col("prev_rate"), cur["rate"], on_zero)).alias("prc_change"),
    )


def daily_change_of_pairs(rates: DataFrame, pairs: Sequence[str]) -> DataFrame:
    """``daily_change`` of many pairs of the wide table; a zero previous rate gives NULL.

    Each day meets the day before it once, with all rates in one array, and is split by pair afterwards,
    so the join moves one row per date instead of one per date and pair.
    """
    days = rates.select("date_val", F.array(*pairs).alias("rates"))
    before = days.select(F.col("date_val").alias("prev_date"), F.col("rates").alias("prev_rates"), F.date_add("date_val", 1).alias("date_val"))
    by_pair = F.inline(F.arrays_zip(F.array(*map(F.lit, pairs)), "prev_rates", "rates")).alias("pair", "prev_rate", "rate")
    return days.join(before, "date_val").select("prev_date", "date_val", by_pair).select(
        "pair", "prev_date", "date_val", "prev_rate", "rate",
        round_values(percent_change(F.col("prev_rate"), F.col("rate"), "null")).alias("prc_change"),
    )


def weekly_report_history(versions: DataFrame) -> DataFrame:
    """Every state that the weekly report has had: its columns, with ``valid_from`` and ``valid_to`` (NULL: still valid).

    ``versions`` holds each rate with the time in which it was known (``rate_versions``). A week's row is valid until a rate of that week
    or of the week before changes. The rates of these 14 days are put together anew for each such moment, so the work grows
    with the number of revisions, not with the length of the history. Percentages of a zero rate are NULL.
    """
    week = F.explode(F.array(week_start("date_val"), F.date_add(week_start("date_val"), 7))).alias("report_week")
    fed = versions.select("*", week)
    moments = fed.select("report_week", F.explode(F.array("known_from", "known_until")).alias("valid_from")).where("valid_from is not null").distinct()
    following = F.lead("valid_from").over(Window.partitionBy("report_week").orderBy("valid_from"))
    moments = moments.withColumn("valid_to", following)
    known = (F.col("known_from") <= F.col("valid_from")) & (F.col("known_until").isNull() | (F.col("known_until") > F.col("valid_from")))
    series = moments.join(fed, "report_week").where(known).select(
        "report_week", "valid_from", "valid_to", F.lit(None).cast("long").alias("id"), "date_val", "rate", F.col("known_from").alias("updated_at")
    )
    keys = ["report_week", "valid_from", "valid_to"]
    states = weekly_comparison(series, EMPTY_MARK, keys=keys).where(F.col("curr_first_week_day") == F.col("report_week"))
    return weekly_report(states, ["valid_from", "valid_to"])
