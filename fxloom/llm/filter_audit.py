"""What each filter of a chain removes in every possible order, and its fair share of all removals.

Filters overlap: a document that fails two of them counts for whichever comes first. All orders follow
from one small table, the number of documents that each set of filters (a coalition) removes
together. The fair share (Shapley value) is the exact solution of a weighted least-squares problem
over the coalitions, constrained so that the shares add up to all removals.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.storage import stored

_SPACE = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(docs: DataFrame) -> DataFrame:
    """``docs``' rows as ``doc_id``, ``source`` and a boolean for each filter that the row fails.

    A: under 200 words. B: under half of the words are distinct. C: over 2% of the characters
    are capitals A-Z. D: holds one of ``#$%&*|``. E: the same text has a row with a smaller id.
    Null texts count as empty. Rows that repeat an id aren't copies of each other; a row
    without id is a copy of any equal text that has one.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    sizes = docs.select("doc_id", "source", text.alias("text"), words.alias("words"), F.sha2(text, 256).alias("digest"), capitals.alias("capitals"))
    rows = sizes.select(
        "doc_id",
        "source",
        "digest",
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.col("capitals").cast("long") > 2 * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"),
    )
    rows = stored(rows, "corpus-failures")
    # Joined by text and id, the copies of a frequent text spread over all tasks.
    firsts = rows.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("first"))
    is_first = (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first"))
    return rows.join(firsts, is_first, "left").withColumn("E", F.col("of").isNull()).drop("digest", "of", "first")


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` players, the weight of every coalition's value (by bit set) in ``n!`` times its Shapley value.

    The normal equations of the kernel-weighted least squares, with the constraint that the
    shares add up to the value of all players, are solved in rationals for every coalition at once.
    """
    coalitions = range(1 << n)
    everyone = (1 << n) - 1
    kernel = {c: Fraction(n - 1, comb(n, c.bit_count()) * c.bit_count() * (n - c.bit_count())) for c in coalitions if 0 < c < everyone}
    rows = []
    for i in range(n):
        left = [sum((w for c, w in kernel.items() if c >> i & c >> j & 1), Fraction(0)) for j in range(n)]
        rows.append([*left, Fraction(1), *(kernel.get(c, Fraction(0)) * (c >> i & 1) for c in coalitions)])
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(int(c == everyone)) for c in coalitions])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(n)) for x in row[n + 1 :]] for row in rows[:n]]


def filter_audit(failures: DataFrame, filters: str, part: str, marks: tuple[str, ...] = ()) -> DataFrame:
    """One row for each ``part``, order of the filters and step, with what the step's filter does there.

    ``failures`` has a boolean column for each letter of ``filters`` (null: passes) and one for each
    of ``marks``. Columns: the part, ``filter_order``, ``step`` (from 1), and counts of rows:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail the filter, but are gone already),
    ``unique_fails`` (fail no other filter), ``<mark>_lost`` (removed here and marked) and ``shapley``,
    the filter's removals summed over all orders. A part without rows doesn't appear.

    Rows are counted by the set of filters they fail, before any shuffle; so a
    part of any size ends as at most ``2 ** len(filters)`` counts.
    """
    n = len(filters)
    failed = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    values = ["rows", *marks]
    counts = failures.groupBy(part, failed.alias("failed")).agg(F.count("*").alias("rows"), *[F.count_if(m).alias(m) for m in marks])
    sets = counts.groupBy(part).agg(F.collect_list(F.struct("failed", *values)).alias("sets"))

    def by_coalition(value: str) -> Column:
        """How many rows each coalition of filters removes, by its bit set."""

        def removed(coalition):
            hit = F.filter("sets", lambda s: s["failed"].bitwiseAND(coalition) != 0)
            return F.aggregate(hit, F.lit(0).cast("long"), lambda total, s: total + s[value])

        return F.transform(F.sequence(F.lit(0), F.lit((1 << n) - 1)), removed)

    total = F.aggregate("sets", F.lit(0).cast("long"), lambda all_rows, s: all_rows + s["rows"])
    games = sets.select(part, total.alias("total"), *[by_coalition(v).alias(f"{v}_gone") for v in values])

    def share(weights: list[int]) -> Column:
        products = F.zip_with(F.col("rows_gone"), F.lit(weights).cast("array<long>"), lambda gone, weight: gone * weight)
        return F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x)

    games = games.withColumn("shares", F.array(*[share(w) for w in shapley_weights(n)]))
    orders = F.lit(["".join(order) for order in permutations(filters)])
    ordered = games.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))

    bit = F.create_map(*[F.lit(x) for i, f in enumerate(filters) for x in (f, i)])
    current = F.substring("filter_order", F.col("step"), F.lit(1))
    ordered = ordered.withColumn("place", bit[current])
    before = F.aggregate(
        F.slice(F.split("filter_order", ""), F.lit(1), F.col("step") - 1), F.lit(0), lambda bits, f: bits + F.get(F.lit([1 << i for i in range(n)]), bit[f])
    )
    ordered = ordered.withColumn("before", before).withColumn("alone", F.get(F.lit([1 << i for i in range(n)]), F.col("place")))

    def gone(value: str, coalition: Column) -> Column:
        return F.get(f"{value}_gone", coalition)

    after = F.col("before") + F.col("alone")
    removed = gone("rows", after) - gone("rows", F.col("before"))
    everything = F.lit((1 << n) - 1)
    return ordered.select(
        part,
        "filter_order",
        "step",
        (F.col("total") - gone("rows", after)).alias("kept"),
        removed.alias("removed"),
        (gone("rows", F.col("alone")) - removed).alias("redundant"),
        (gone("rows", everything) - gone("rows", everything - F.col("alone"))).alias("unique_fails"),
        *[(gone(m, after) - gone(m, F.col("before"))).alias(f"{m}_lost") for m in marks],
        F.get("shares", F.col("place")).alias("shapley"),
    )
