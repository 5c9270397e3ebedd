"""Not-modified revisits of web captures: an as-of join to the latest earlier full response.

A crawler that gets "304 Not Modified" stores a revisit record without content. Here each one is
matched with the latest earlier full response of the same canonical URL. The validators must
agree, and the revisit's headers update those of the response, but for headers that describe the stored
content or one connection only.

Time is cut into slices. The last response of each slice is found first, so a URL with very many
captures is spread over its slices, and only one row per slice has to be put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer can't change.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """Without scheme, ``www.``, fragment, tracking parameters and last slash; the host in lower case."""
    plain = F.regexp_replace(F.regexp_replace(url, "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[wW]{3}\.)?", "")
    plain = F.regexp_replace(F.regexp_replace(plain, r"(?<=[?&])(?:utm_[^&=]*|ref)=[^&]*(?:&|$)", ""), r"[?&]$", "")
    host = F.regexp_extract(plain, "^[^/?]*", 0)
    return F.concat(F.lower(host), F.regexp_replace(plain.substr(F.length(host) + 1, F.length(plain)), "/$", ""))


def _header(headers: str, name: str) -> Column:
    found = F.filter(headers, lambda h: F.lower(h["name"]) == name)
    return F.try_element_at(found, F.lit(1))["value"]


def resolve_revisits(records: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """One row per revisit record, with what it stands for.

    ``records`` has ``record_id``, ``kind`` (``response`` or ``revisit``), ``url``, ``captured_at``, ``status``
    and ``headers`` (an array of ``name`` and ``value``). Full responses are those of status 200.
    Returns ``record_id``, ``url``, ``captured_at``, ``response_id``, ``outcome`` and ``headers``. ``outcome`` is
    ``resolved``, ``validators differ`` (then the revisit keeps its own headers) or ``no earlier
    response``. An entity tag decides if both sides have one, else the modification date; without
    either, the match counts. A response of the same time isn't earlier; of several at one
    time, that of the largest id is taken. Revisits without URL or time match nothing.
    """
    held = F.struct("captured_at", "record_id", F.col("headers").alias("headers"))
    rows = records.select("record_id", "kind", "url", "captured_at", "status", "headers").withColumns({"page": canonical_url(F.col("url")), "slice": F.floor(F.unix_seconds(F.col("captured_at").cast("timestamp")) / slice_seconds)})
    findable = F.col("page").isNotNull() & F.col("slice").isNotNull()
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    used = rows.where(findable & (full | (F.col("kind") == "revisit"))).withColumn("response", F.when(full, held))
    by_slice = used.groupBy("page", "slice").agg(F.max_by("response", F.when(full, F.struct("captured_at", "record_id"))).alias("last"))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_slice.withColumn("carried", F.last("last", ignorenulls=True).over(before)).select("page", "slice", "carried")
    ordered = Window.partitionBy("page", "slice").orderBy("captured_at", F.col("kind").desc(), "record_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = used.withColumn("near", F.last("response", ignorenulls=True).over(ordered)).where("kind = 'revisit'").join(carried, ["page", "slice"], "left")
    found = found.withColumn("match", F.coalesce("near", "carried")).select("record_id", "url", "captured_at", "headers", "match")
    lost = rows.where((F.col("kind") == "revisit") & ~findable).select("record_id", "url", "captured_at", "headers").withColumn("match", F.lit(None).cast(found.schema["match"].dataType))

    tag = lambda headers: F.regexp_replace(_header(headers, "etag"), "^W/", "")
    same_tag, same_date = tag("headers") == tag("match.headers"), _header("headers", "last-modified") == _header("match.headers", "last-modified")
    outcome = F.when(F.col("match").isNull(), "no earlier response").when(F.coalesce(same_tag, same_date, F.lit(True)), "resolved").otherwise("validators differ")
    updates = F.filter("headers", lambda h: ~F.lower(h["name"]).isin(FIXED_HEADERS))
    kept = F.filter("match.headers", lambda h: ~F.exists(updates, lambda u: F.lower(u["name"]) == F.lower(h["name"])))
    return found.unionByName(lost).withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.when(F.col("outcome") == "resolved", F.col("match.record_id")).alias("response_id"), "outcome",
        F.when(F.col("outcome") == "resolved", F.coalesce(F.concat(kept, updates), "match.headers")).otherwise(F.col("headers")).alias("headers"),
    )
