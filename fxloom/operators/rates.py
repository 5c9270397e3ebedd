"""Rate-table shapes: staging projection, wide <-> long, raw documents -> long.

The warehouse keeps one wide row per date (169 rate columns). Analytics run on
the long form ``(pair, date_val, rate)`` so that every pair is handled by the
same plan, in parallel, instead of one hard-coded column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.scalar import json_success, parse_json, strict_date
from fxloom.operators.raw import KEPT
from fxloom.schemas import PAIRS

_FILE_DATE = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"


def stage_rates(rates: DataFrame) -> DataFrame:
    """The staging model: id, date, the 169 rates and updated_at, with no cast or filter."""
    return rates.select("id", "date_val", *PAIRS, "updated_at")


def pair_series(rates: DataFrame, pair: str) -> DataFrame:
    """One pair of the wide table as a series ``(id, date_val, rate, updated_at)``.

    Only the four needed columns reach the parquet scan.
    """
    return rates.select("id", "date_val", F.col(pair).alias("rate"), "updated_at")


def wide_to_long(rates: DataFrame, pairs: Sequence[str] = PAIRS) -> DataFrame:
    """Unpivot to one row per date and pair, NULL rates kept.

    A narrow transformation (no shuffle); choosing ``pairs`` first prunes the scan.
    """
    return rates.unpivot(
        ["id", "date_val", "updated_at"], list(pairs), "pair", "rate"
    ).select("id", "date_val", "pair", "rate", "updated_at")


def long_to_wide(long: DataFrame, pairs: Sequence[str] = PAIRS) -> DataFrame:
    """Pivot ``(pair, date_val, rate, updated_at)``, with or without ``id``, back to one row per date.

    Where a date repeats, each pair takes the rate of its latest update, then of the greatest
    ``id``, then the greatest rate; ``id`` and ``updated_at`` are those of the date's latest row.
    Rows without a date share one row. First each pair is reduced to its newest rate, combined
    map-side, so that a date gathers no more entries than there are pairs.
    """
    has_id = "id" in long.columns
    rows = long if has_id else long.withColumn("id", F.lit(None).cast("long"))
    newest = (
        rows.where(F.col("pair").isin(list(pairs))).groupBy("date_val", "pair")
        .agg(F.max(F.struct("updated_at", "id", "rate")).alias("newest"))
    )
    dates = newest.groupBy("date_val").agg(
        F.max(F.struct("newest.updated_at", "newest.id")).alias("last"),
        F.map_from_entries(F.collect_list(F.struct("pair", "newest.rate"))).alias("rates"),
    )
    ids = [F.col("last.id").alias("id")] if has_id else []
    return dates.select(*ids, "date_val", *[F.col("rates")[p].alias(p) for p in pairs], F.col("last.updated_at").alias("updated_at"))


def document_date(filename) -> F.Column:
    """The date named by a file name ending in ``yyyy-mm-dd.json``, else NULL."""
    return strict_date(F.regexp_extract(filename, _FILE_DATE, 1))


def document_dates(raw: DataFrame) -> DataFrame:
    """Raw rows holding a successful document of a calendar date: ``(date_val, last_modified, data)``.

    A ``verdict`` that a purge has stored tells which documents succeeded; only rows without one are parsed.
    """
    success = json_success(F.col("data"))
    if "verdict" in raw.columns:
        success = F.coalesce(F.col("verdict") == KEPT, success)
    dates = raw.select(document_date(F.col("filename")).alias("date_val"), "last_modified", "data", success.alias("success"))
    return dates.where(F.col("date_val").isNotNull() & F.col("success")).drop("success")


def newest_documents(raw: DataFrame) -> DataFrame:
    """Per date, the newest successful raw document: ``(date_val, last_modified, data)``.

    Candidates are rows whose data is JSON with top-level ``success`` true and whose
    file name ends in a calendar date. Ties on ``last_modified`` go to the greater
    text. A date with many documents is reduced map-side before the shuffle.
    """
    newest = F.max(F.struct("last_modified", "data")).alias("doc")
    return document_dates(raw).groupBy("date_val").agg(newest).select("date_val", "doc.last_modified", "doc.data")


def quotes_long(docs: DataFrame) -> DataFrame:
    """One row per quote of each document: ``(pair, date_val, rate, updated_at)``.

    ``pair`` is the quote key in lower case; ``rate`` is NULL unless the quote is a
    JSON number. ``updated_at`` is the document's ``last_modified``.
    """
    quotes = F.try_variant_get(parse_json(F.col("data")), "$.quotes", "map<string,variant>")
    exploded = docs.select("date_val", "last_modified", F.explode(quotes).alias("key", "value"))
    kind = F.schema_of_variant(F.col("value"))
    is_number = ~kind.rlike("^(STRING|BOOLEAN|VOID|OBJECT|ARRAY)")
    return exploded.select(
        F.lower("key").alias("pair"),
        "date_val",
        F.when(is_number, F.variant_get("value", "$", "double")).alias("rate"),
        F.col("last_modified").alias("updated_at"),
    )


def raw_to_long(raw: DataFrame) -> DataFrame:
    """Rate rows of the newest successful raw document of each date."""
    return quotes_long(newest_documents(raw))


def own_rates(long: DataFrame) -> DataFrame:
    """One rate for every pair and date that has any: of repeated dates the greatest id (NULL lowest), then the greatest rate."""
    rows = long.where(F.col("rate").isNotNull() & F.col("date_val").isNotNull())
    return rows.groupBy("pair", "date_val").agg(F.max(F.struct("id", "rate"))["rate"].alias("rate"))


def daily_rates_filled(long: DataFrame) -> DataFrame:
    """A rate for every pair and calendar day: the day's own, else the latest earlier one, however old.

    ``(pair, date, rate, rate_date)`` from each pair's first rate to the last date of ``long`` (``id, date_val, pair, rate``), whether
    or not that date has rates. Where a pair's date repeats, the greatest id counts (NULL lowest), then the greatest rate. Each rate is
    written out until the day before the next one, so no day is joined with earlier ones.
    """
    last = long.agg(F.max("date_val")).scalar()
    days = own_rates(long)
    following = F.lead("date_val").over(Window.partitionBy("pair").orderBy("date_val"))
    held = days.withColumn("until", F.coalesce(F.date_sub(following, 1), last))
    return held.select("pair", F.explode(F.sequence("date_val", "until")).alias("date"), "rate", F.col("date_val").alias("rate_date"))


def rate_mismatches(long: DataFrame, documents: DataFrame) -> DataFrame:
    """Every disagreement between the rate table (``long``) and the newest documents' rates (``raw_to_long``).

    ``problem`` is 'different', 'no_rate' (only the document has one), 'no_document' (only the table has one) or
    'not_in_table' (the table has no row for the document's pair and date). Where neither side has a rate there is no row.
    """
    table = long.select("pair", "date_val", F.col("rate").alias("table_rate"), F.col("updated_at").alias("table_updated_at"), F.lit(True).alias("in_table"))
    found = documents.select("pair", "date_val", F.col("rate").alias("document_rate"), F.col("updated_at").alias("document_updated_at"))
    ours, theirs = F.col("table_rate"), F.col("document_rate")
    problem = (
        F.when(F.col("in_table").isNull() & theirs.isNotNull(), "not_in_table")
        .when(ours.isNull() & theirs.isNotNull(), "no_rate")
        .when(ours.isNotNull() & theirs.isNull(), "no_document")
        .when(ours != theirs, "different")
    )
    columns = ["pair", "date_val", "table_rate", "document_rate", "table_updated_at", "document_updated_at"]
    return table.join(found, ["pair", "date_val"], "full_outer").select(*columns, problem.alias("problem")).where(F.col("problem").isNotNull())


def currency_correlations(long: DataFrame, pairs: Sequence[str] = PAIRS) -> DataFrame:
    """How closely the daily changes of every two ``pairs`` go together: ``(pair_a, pair_b, days, correlation)``.

    A change is that from the calendar day before, as a share of it; after a gap or a zero rate there is none. ``days`` counts the dates
    on which both pairs changed, and ``correlation`` is Pearson's over them: NULL for fewer than two days or where one side never varies.
    Two pairs without a common day have a row too. The join has a row for every two pairs and date; each is summed before the shuffle.
    """
    before = Window.partitionBy("pair").orderBy("date_val")
    rates = own_rates(long.where(F.col("pair").isin(list(pairs)))).withColumns({"day_before": F.lag("date_val").over(before), "previous": F.lag("rate").over(before)})
    follows = (F.col("day_before") == F.date_sub("date_val", 1)) & (F.col("previous") != 0)
    changes = rates.where(follows).select("date_val", "pair", ((F.col("rate") - F.col("previous")) / F.col("previous")).alias("change"))
    a, b = changes.toDF("date_val", "pair_a", "a"), changes.toDF("date_val", "pair_b", "b")
    varies = (F.min("a") != F.max("a")) & (F.min("b") != F.max("b"))
    # Not corr(), which fails where a side never varies.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    found = a.join(b, (a.date_val == b.date_val) & (F.col("pair_a") < F.col("pair_b"))).groupBy("pair_a", "pair_b").agg(
        F.count("*").alias("days"), F.when(varies, correlation).alias("correlation")
    )
    names = long.sparkSession.createDataFrame([(p, sorted(q for q in pairs if q > p)) for p in pairs], "pair_a string, others array<string>")
    every = names.select("pair_a", F.explode("others").alias("pair_b"))
    return every.join(found, ["pair_a", "pair_b"], "left").select("pair_a", "pair_b", F.coalesce("days", F.lit(0)).cast("long").alias("days"), "correlation")


def rate_versions(raw: DataFrame, pair: str) -> DataFrame:
    """Every change of what the raw documents say about one pair's rate on a date: ``(date_val, known_from, known_until, rate)``.

    From ``known_from`` until before ``known_until`` (NULL: still) the date's newest successful document gives ``rate``. A document
    that repeats the rate changes nothing; while the newest one lacks the pair, the date has no row.
    """
    documents = document_dates(raw).groupBy("date_val", "last_modified").agg(F.max("data").alias("data"))
    quoted = quotes_long(documents).where(F.col("pair") == pair).groupBy("date_val", F.col("updated_at").alias("last_modified")).agg(F.max("rate").alias("rate"), F.lit(True).alias("quoted"))
    steps = documents.select("date_val", "last_modified").join(quoted, ["date_val", "last_modified"], "left")
    state = F.struct(F.coalesce("quoted", F.lit(False)).alias("quoted"), "rate")
    order = Window.partitionBy("date_val").orderBy("last_modified")
    unknown = F.struct(F.lit(False).alias("quoted"), F.lit(None).cast("double").alias("rate"))
    changed = steps.select("date_val", "last_modified", state.alias("state")).where("last_modified is not null")
    changed = changed.withColumn("before", F.coalesce(F.lag("state").over(order), unknown)).where(~F.col("state").eqNullSafe(F.col("before")))
    spans = changed.withColumn("known_until", F.lead("last_modified").over(order)).where("state.quoted")
    return spans.select("date_val", F.col("last_modified").alias("known_from"), "known_until", "state.rate")
