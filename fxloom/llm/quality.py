"""Quality classifier by co-training two views: a document's text and its page metadata.

Each view has a logistic regression of its own. In each round, both score every unlabelled document,
and those of which one view is sure teach the other: each of their features gets a vote for good or
for poor. The votes are added up in Spark, so that only two numbers for each feature
reach the next fit, however many documents there are. At the end, held-out labels calibrate the two views together, and all
documents are scored.

Fitting uses a bounded sample of the labelled documents and all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fxloom.llm.storage import stored, without_rows
from fxloom.llm.text import PUNCTUATION, mix, row_steps, shingle_sets, words_of

#: Hashed words, then binned measures of the text.
WORD_BITS, BINS = 18, 32
TEXT_FEATURES, PAGE_FEATURES = (1 << WORD_BITS) + 4 * BINS, 1 << 12
#: Rounds of exchanged labels, and how sure a view must be to give one.
ROUNDS, SURE = 3, 0.98
#: Documents whose votes are counted at once; keeps the work arrays small.
VOTERS = 500


def _text_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words, and the shares of capitals, symbols, different words and word length, in bins."""
    words = words_of(texts, lower=True, between=PUNCTUATION)
    h, first = shingle_sets(words, 1)
    n, total = np.diff(first), np.maximum(words.counts, 1)
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    at = np.concatenate([[0], np.cumsum(sizes)])
    upper = np.concatenate([[0], np.cumsum((words.data >= 65) & (words.data <= 90))])
    marks = np.concatenate([[0], np.cumsum(PUNCTUATION[words.data] & (words.data > 32))])
    share = lambda x: (x[at[1:]] - x[at[:-1]]) / np.maximum(sizes, 1)
    measures = [share(upper), share(marks), n / total, sizes / total / 20]
    bins = np.stack([(1 << WORD_BITS) + i * BINS + np.minimum(m * BINS, BINS - 1).astype(np.int64) for i, m in enumerate(measures)], 1)
    places = np.concatenate([h >> np.uint64(64 - WORD_BITS), bins.ravel().astype(np.uint64)]).astype(np.int32)
    row = np.concatenate([np.repeat(np.arange(len(n)), n), np.repeat(np.arange(len(n)), 4)])
    return places[np.argsort(row, kind="stable")], np.concatenate([[0], np.cumsum(n + 4)])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_steps(batch.column(0)):
            places, first = _text_view(batch.column(0).slice(a, b - a))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(first.astype(np.int32), places), *(c.slice(a, b - a) for c in batch.columns[1:])], ["words", *batch.schema.names[1:]])


class _Rows:
    """Sparse 0/1 features of some rows."""

    def __init__(self, lists: list[np.ndarray]):
        self.n = len(lists)
        self.row = np.repeat(np.arange(self.n), [len(x) for x in lists])
        self.place = np.concatenate([np.empty(0, np.int64), *lists]).astype(np.int64)

    def score(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.place], self.n) + weights[-1]


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _fit(rows: _Rows, good: np.ndarray, use: np.ndarray, size: int, votes: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression over the features that differ clearly between the classes; the last weight is the bias.

    ``votes`` holds how many confident documents of each class (poor, good) have each feature, and at the end
    how many there are. Such a document counts as one example for each of its features, all of them together as one row; all
    documents together weigh no more than the labelled rows.
    """
    mine = use[rows.row]
    row, place = rows.row[mine], rows.place[mine]
    n1, n0 = max(1, (use & (good == 1)).sum()), max(1, (use & (good == 0)).sum())
    votes = votes * min(1, (n1 + n0) / max(votes[:, -1].sum(), 1))
    seen1, seen0 = np.bincount(place, good[row] == 1, size) + votes[1, :-1], np.bincount(place, good[row] == 0, size) + votes[0, :-1]
    n1, n0 = n1 + votes[1, -1], n0 + votes[0, -1]
    both = (seen1 + seen0) / (n1 + n0)
    gap = np.abs(seen1 / n1 - seen0 / n0) / np.sqrt(np.maximum(both * (1 - both), 1e-9) * (1 / n1 + 1 / n0))
    chosen = np.flatnonzero((gap > 3.5) & (seen1 + seen0 >= 3))
    place_of = np.full(size, -1)
    place_of[chosen] = np.arange(len(chosen))
    kept = place_of[place] >= 0
    row, place = row[kept], place_of[place[kept]]
    poor, fine = votes[:, chosen] * votes[:, -1].sum() / max(votes[:, chosen].sum(), 1)
    w, bias = np.zeros(len(chosen)), np.log(n1 / n0)
    first, second, beta = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), (0.9, 0.99)
    for step in range(1, steps + 1):
        p = _probability(np.bincount(row, w[place], rows.n) + bias)
        miss = np.where(use, p - good, 0) / (n1 + n0)
        voted = ((poor + fine) * _probability(w + np.log(n1 / n0)) - fine) / (n1 + n0)
        slope = np.append(np.bincount(place, miss[row], len(chosen)) + voted + 2e-4 * w, miss.sum())
        first, second = beta[0] * first + (1 - beta[0]) * slope, beta[1] * second + (1 - beta[1]) * slope**2
        move = 0.1 * first / (1 - beta[0] ** step) / (np.sqrt(second / (1 - beta[1] ** step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    weights = np.zeros(size + 1)
    weights[chosen], weights[-1] = w, bias
    return weights


def _voting(weights: list[np.ndarray]):
    """For stored features: how often a view is sure of a document, and its features for the other view (``view``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = [np.zeros((2, len(w)), np.int64) for w in weights]
        for part in (batch.slice(at, VOTERS) for batch in batches for at in range(0, batch.num_rows, VOTERS)):
            places = [np.asarray(part.column(i).flatten()) for i in (0, 1)]
            rows = [np.repeat(np.arange(part.num_rows), np.asarray(pc.list_value_length(part.column(i)))) for i in (0, 1)]
            for i, w in enumerate(weights):
                p = _probability(np.bincount(rows[i], w[places[i]], part.num_rows) + w[-1])
                for kind, sure in enumerate((p < 1 - SURE, p > SURE)):
                    other = votes[1 - i][kind]
                    other[:-1] += np.bincount(places[1 - i][sure[rows[1 - i]]], minlength=len(other) - 1)
                    other[-1] += sure.sum()
        for view, (poor, good) in enumerate(votes):
            place = np.flatnonzero(poor + good)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), view, np.int32)), pa.array(place), pa.array(poor[place]), pa.array(good[place])], ["view", "place", "poor", "good"])

    return run


def _votes(features: DataFrame, weights: list[np.ndarray]) -> list[np.ndarray]:
    """The votes of all confident documents for each view: at most two numbers for each feature, whatever their number."""
    cast = features.mapInArrow(_voting(weights), "view int, place long, poor long, good long")
    table = cast.groupBy("view", "place").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toArrow()
    votes = [np.zeros((2, len(w))) for w in weights]
    view, place = np.asarray(table["view"]), np.asarray(table["place"])
    for i, v in enumerate(votes):
        v[:, place[view == i]] = np.asarray(table["poor"])[view == i], np.asarray(table["good"])[view == i]
    return votes


def _calibrate(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights and bias that turn the views' scores into one log-odds, by Newton steps."""
    x = np.column_stack([scores, np.ones(len(good))])
    w = np.array([1.0, *[0.0] * (x.shape[1] - 1)])
    for _ in range(25):
        p = _probability(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (p - good) + 1e-2 * (w - [1.0, *[0.0] * (len(w) - 1)]))
    return w


def _page_view(docs: DataFrame, columns: list[str], length_col: str | None):
    """Hashed metadata values, one by one and all together; null is a value of its own."""
    held = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns]
    if length_col:
        held.append(F.coalesce(F.floor(2 * F.log2(F.greatest(F.col(length_col), F.lit(1)))).cast("string"), F.lit("\0")))
    single = [F.pmod(F.xxhash64(F.lit(i), c), F.lit(PAGE_FEATURES)).cast("int") for i, c in enumerate(held)]
    return F.array(*single, F.pmod(F.xxhash64(*held[: len(columns)]), F.lit(PAGE_FEATURES)).cast("int")) if held else F.array().cast("array<int>")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", page_cols: tuple[str, ...] = ("source", "lang"), length_col: str | None = "n_chars", max_labelled: int = 12_000) -> dict:
    """Fit both views. ``labels`` has ``id_col`` and ``good`` (1 or 0).

    At most about ``max_labelled`` labelled documents, chosen by a hash of their id, are used, and all
    documents without a label. With labels of one kind only, the model returns their share.
    """
    known = labels.where("good is not null").groupBy(F.col(id_col).alias("id")).agg(F.min("good").cast("int").alias("good"))
    lot = F.pmod(F.xxhash64(F.col("id"), F.lit(7)), F.lit(1_000_000)) / 1_000_000
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _page_view(docs, list(page_cols), length_col).alias("page"))
    features = lambda chosen, more: chosen.select("text", "page", more).mapInArrow(_features, f"words array<int>, page array<int>, {more} {chosen.schema[more].dataType.simpleString()}")
    sample = known.where(lot < max_labelled / max(known.count(), 1))
    table = features(rows.join(F.broadcast(sample), "id"), "good").toArrow()
    sizes = (TEXT_FEATURES, PAGE_FEATURES)
    views = [_Rows([np.asarray(x.values) for x in table[name]]) for name in ("words", "page")]
    good = np.asarray(table["good"], np.int64) if len(table) else np.empty(0, np.int64)
    if len(set(good.tolist())) < 2:
        share = np.clip(good.mean() if len(good) else 1, 0.01, 0.99)
        return {"text": np.zeros(TEXT_FEATURES + 1), "page": np.zeros(PAGE_FEATURES + 1), "both": np.array([0, 0, np.log(share / (1 - share))])}
    held_out = mix(np.arange(len(good), dtype=np.uint64)) % np.uint64(4) == 0
    # Only ids are joined with the labels: neither texts nor features are shuffled.
    every = stored(features(rows, "id").withColumn("row", F.monotonically_increasing_id()), "corpus-features")
    others = without_rows(every, every.join(known, "id", "left_semi").select("row"), "row").select("words", "page")
    votes = [np.zeros((2, size + 1)) for size in sizes]
    for last in range(ROUNDS):
        weights = [_fit(view, good, ~held_out, size, v) for view, size, v in zip(views, sizes, votes)]
        if last < ROUNDS - 1:
            votes = _votes(others, weights)
    scores = np.column_stack([view.score(w) for view, w in zip(views, weights)])
    test = held_out if len(set(good[held_out].tolist())) == 2 else np.full(len(good), True)
    return {"text": weights[0], "page": weights[1], "both": _calibrate(scores[test], good[test])}


def scored(docs: DataFrame, model: dict, text_col: str = "text", page_cols: tuple[str, ...] = ("source", "lang"), length_col: str | None = "n_chars", score: str = "quality_score") -> DataFrame:
    """All rows and columns, with ``score``: the calibrated probability that a document is good.

    A null or empty text is scored as one without words; null metadata is a value like others. A column already
    named ``score`` gives way to the new one.
    """
    page = score
    rows = docs.drop(page).withColumn(page, _page_view(docs, list(page_cols), length_col))
    place = rows.columns.index(text_col)
    text_weights, page_weights, both = model["text"].astype(np.float32), model["page"], model["both"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_steps(batch.column(place)):
                part = batch.slice(a, b - a)
                places, first = _text_view(part.column(place))
                text_score = np.add.reduceat(text_weights[places], first[:-1]) + text_weights[-1]
                pages = np.asarray(part.column(part.num_columns - 1).flatten()).reshape(b - a, -1)
                score = np.column_stack([text_score, page_weights[pages].sum(1) + page_weights[-1]]) @ both[:2] + both[2]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(_probability(score))], part.schema.names)

    fields = [f for f in rows.schema.fields if f.name != page]
    return rows.mapInArrow(run, StructType([*fields, StructField(page, DoubleType())]))
