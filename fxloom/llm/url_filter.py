"""URL filter: rules first, then the likelihood ratio of two character language models.

One model learns accepted URLs, the other rejected ones. Each character is judged in the
longest context, of up to four characters, in which training saw it; probabilities are smoothed
with those of the next shorter context. The mean log-likelihood difference per character is
compared with a limit. All labelled URLs are counted, and all of them set the limit: each half is judged
by models of the other half. Everything is plain DataFrame work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.storage import stored

ORDER, SMOOTHING = 4, 2.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    host = F.coalesce(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, _UPPER, _LOWER), path


def _grams(urls: DataFrame) -> DataFrame:
    """A row for each character of a URL, with the characters before it."""
    padded = F.concat(F.lit("\x02" * ORDER), F.translate("url", _UPPER, _LOWER))
    return urls.withColumn("padded", padded).withColumn("at", F.explode(F.sequence(F.lit(ORDER + 1), F.greatest(F.length("padded"), F.lit(ORDER + 1)))))


def _fit(labelled: DataFrame) -> list[DataFrame]:
    """For each context length, the log-likelihood difference of every character seen in it."""
    longest = F.expr(f"substring(padded, at - {ORDER}, {ORDER + 1})").alias("longest")
    counted = stored(_grams(labelled).groupBy(longest).agg(F.sum("accepted").alias("a"), F.sum(1 - F.col("accepted")).alias("r")), "url-counts")
    tables, shorter = [], None
    for n in range(ORDER + 1):
        gram = F.expr(f"substring(longest, {ORDER + 1 - n}, {n + 1})")
        seen = counted.groupBy(gram.alias("gram")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        context = F.expr(f"substring(gram, 1, {n})")
        totals = seen.groupBy(context.alias("context")).agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
        table = seen.withColumn("context", context).join(totals, "context")
        if shorter is None:
            table = table.withColumns({"below_a": F.lit(1 / 128), "below_r": F.lit(1 / 128)})
        else:
            table = table.withColumn("shorter", F.expr(f"substring(gram, 2, {n})")).join(shorter.select(F.col("gram").alias("shorter"), F.col("p_a").alias("below_a"), F.col("p_r").alias("below_r")), "shorter")
        smooth = lambda k: (F.col(k) + SMOOTHING * F.col(f"below_{k}")) / (F.col(f"all_{k}") + SMOOTHING)
        shorter = stored(table.select("gram", smooth("a").alias("p_a"), smooth("r").alias("p_r")), "url-model")
        tables.append(shorter.select(F.col("gram").alias(f"gram_{n}"), F.log(F.col("p_a") / F.col("p_r")).alias(f"gain_{n}")))
    return tables


def _scores(urls: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """``url`` and its mean gain per character."""
    rows = _grams(urls.select("url").distinct()).select("url", F.expr(f"substring(padded, at - {ORDER}, {ORDER + 1})").alias("longest"))
    gains = rows.select("longest").distinct()
    for n in range(ORDER, -1, -1):
        gains = gains.withColumn(f"gram_{n}", F.expr(f"substring(longest, {ORDER + 1 - n}, {n + 1})")).join(tables[n], f"gram_{n}", "left")
    # Stored, so that its size is known when the join with every character is planned.
    gains = stored(gains.select("longest", F.coalesce(*(f"gain_{n}" for n in range(ORDER, -1, -1)), F.lit(0.0)).alias("gain")), "url-gains")
    return rows.join(gains, "longest").groupBy("url").agg(F.avg("gain").alias("score"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` are (verdict, host, path). A rule fits its host and all subdomains if the URL's path starts
    with the rule's; the longest wins. All other URLs are judged by the models, which are fitted to all of
    ``labelled`` (``url``, ``accepted`` 1 or 0). The limit lies between the scores that nearly all accepted and nearly all rejected
    URLs get from models fitted without their half; a kind with URLs in one half only is in both fits. A null or empty URL, or one
    without characters known to the models, scores 0. Without labels of both kinds, URLs are allowed.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col(id_col).alias("page_id"), F.coalesce(url_col, F.lit("")).alias("url")).withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + rule_host) & F.col("path").startswith(rule_path)
        rule, verdict = F.when(fits, rule_host + rule_path).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    rows = rows.withColumns({"rule": rule, "verdict": verdict})

    known = labelled.where("url is not null and accepted is not null").groupBy("url").agg(F.min("accepted").alias("accepted"))
    known = stored(known, "url-labels")
    half = F.pmod(F.xxhash64("url", F.lit(5)), F.lit(2))
    halves = [(r.accepted, r.half) for r in known.groupBy("accepted", half.alias("half")).count().collect()]
    kinds = [kind for kind, _ in halves]
    undivided = F.col("accepted").isin([kind for kind in kinds if kinds.count(kind) == 1])
    tried = [_scores(known.where(half == h), _fit(known.where((half != h) | undivided))) for h in sorted({h for _, h in halves})] if len(set(kinds)) == 2 else []
    # Scores are counted by thousandths, so that the percentiles need little memory however many URLs there are.
    counts = reduce(DataFrame.unionByName, tried, known.selectExpr("url", "0D as score").limit(0)).join(known, "url").groupBy("accepted", F.round("score", 3).alias("score")).count()
    tried = counts.groupBy().agg(
        F.expr("percentile(score, 0.05, count) filter (where accepted = 1)").alias("low"), F.expr("percentile(score, 0.95, count) filter (where accepted = 0)").alias("high")
    ).first()
    limit = (tried["low"] + tried["high"]) / 2 if None not in (tried["low"], tried["high"]) else float("-inf")
    scores = _scores(rows.where("verdict is null"), _fit(known)).withColumnRenamed("url", "scored_url")
    judged = rows.join(scores, (F.col("url") == F.col("scored_url")) & F.col("verdict").isNull(), "left")
    by_model = F.when(F.coalesce("score", F.lit(0.0)) >= limit, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")
