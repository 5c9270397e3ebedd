"""Corpus operators against plain brute-force versions, on small texts made up for these tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, keep_one_of_each_group
from fxloom.llm.components import components
from fxloom.llm.decontamination import benchmark_copies, without_benchmark
from fxloom.llm.fm_index import repeated_starts
from fxloom.llm.near_dedup import near_duplicates
from fxloom.llm.quality import fit, scored
from fxloom.llm.storage import stored, without_rows
from fxloom.llm.substring_dedup import repeated_passages, without_repeats

SCHEMA = "doc_id long, text string, class string, row string, source string, lang string, n_chars long"


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    pool = [f"w{i}" for i in range(400)]
    base = [rng.choice(pool) for _ in range(120)]
    made = [None, "", " \n ", "one", "one two three", "One TWO three", "ééé x y", " ".join(rng.choice(pool) for _ in range(9000))]
    for edits in [0, 0, *range(1, 25)]:  # near copies, from equal to barely alike
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(pool)
        made.append(" ".join(copy))
    made += [" ".join(rng.choice(pool) for _ in range(40)) + " \n" + " ".join(base[:36]) for _ in range(5)]
    made.append("a b " * 60)
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, None, "en", len(t or "")) for i, t in texts.items()], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


@pytest.mark.parametrize("hot", [2, 5000])
def test_repeated_passages_equal_brute_force(docs, texts, hot):
    starts = {}
    for i, t in texts.items():
        w = words(t)
        for k in range(len(w) - 34):
            starts.setdefault(tuple(w[k : k + 35]), []).append((i, k))
    gone = {i: set() for i in texts}
    for places in starts.values():
        for i, k in places if len(places) > 1 else []:
            gone[i].update(range(k, k + 35))
    expected = {}
    for i, t in texts.items():
        kept = " ".join(w for k, w in enumerate(words(t)) if k not in gone[i])
        expected[i] = (len(words(t)), len(gone[i]), hashlib.sha256(kept.encode()).hexdigest())
    result, _ = repeated_passages(docs, hot=hot)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in result.collect()} == expected


def test_rows_there_twice_lose_their_windows_and_no_row_is_lost(docs):
    twice = docs.where("doc_id = 7").unionByName(docs.where("doc_id = 7")).unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    rows = without_repeats(twice).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in rows] == [(None, "one"), (7, ""), (7, "")]


def test_one_row_of_each_group_stays_with_its_whole_text(spark):
    rng = random.Random(5)
    a, b, c, d = (" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(4))
    rows = [(9, a), (9, a), (None, b), (None, b), (4, c), (3, c + " end"), (4, d), (None, d), (8, None), (8, "")]
    table = spark.createDataFrame([(i, t, "x", None, None, "en", len(t or "")) for i, t in rows], SCHEMA)
    kept = cut_repeated_passages(spark, keep_one_of_each_group(spark, table, ""), "")
    assert kept.columns == table.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(9, a), (None, b), (3, c + " end"), (4, d), (8, None), (8, "")], key=str)


@pytest.fixture
def never_broadcast(spark):
    """As if every joined table were large."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_dropping_rows_leaves_the_others_where_they_are(spark, never_broadcast):
    rows = stored(spark.range(0, 1000, 1, 5).withColumn("row", F.monotonically_increasing_id()), "test-rows")
    left = without_rows(rows, rows.where("id % 7 = 0 or id between 300 and 500").select("row"), "row")
    assert sorted(r.id for r in left.collect()) == [i for i in range(1000) if i % 7 and not 300 <= i <= 500]
    assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()


def test_copies_are_dropped_without_moving_texts(spark, never_broadcast):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id long, text string")
    kept = keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()


def test_index_marks_exactly_the_repeated_windows():
    rng = np.random.default_rng(3)
    text = np.concatenate([rng.integers(1, 4, 400), [0]])
    got = repeated_starts(np.unique(text, return_inverse=True)[1], np.array([0]), np.array([400 - 6]), 7)[:394]
    seen = [tuple(text[i : i + 7]) for i in range(394)]
    assert got.tolist() == [seen.count(x) > 1 for x in seen]


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)]
    got = components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 120)}}


def test_benchmark_copies_are_found_and_clean_documents_stay(spark, docs, texts):
    item = " ".join(words(texts[7])[50:90])
    benchmark = spark.createDataFrame([(1, item.upper()), (2, "never there at all in any text"), (3, None), (4, "")], "item_id long, text string")
    found = benchmark_copies(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.similarity) for r in found] == [(7, 1, 50, 1.0)]
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(texts) - {7}


def test_documents_shorter_than_a_benchmark_item_are_compared_whole(spark):
    item = [f"w{i}" for i in range(40)]
    cuts = {1: item[:39], 2: item[5:], 3: item[:20] + item[21:], 4: item[:31], 5: item[:30], 6: item[:3], 7: []}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in cuts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "w0 w1 w2 w3")], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.n_words, r.similarity) for r in benchmark_copies(table, benchmark).where("item_id = 1").collect()}
    assert found == {1: (0, 39, 35 / 36), 2: (0, 35, 31 / 36), 3: (0, 39, 31 / 40), 4: (0, 31, 27 / 36)}
    assert {r.doc_id for r in without_benchmark(table, benchmark.where("item_id = 1")).collect()} == {5, 6, 7}


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        text = " ".join(rng.choice(["river", "stone", "house", "light", "green"]) for _ in range(30)) + (" rubbish nonsense" if bad else "")
        rows.append((i, text, None, None, "s1", None, len(text), int(not bad)))
    table = spark.createDataFrame(rows, SCHEMA + ", good int")
    model = fit(table, table.where("doc_id < 400").select("doc_id", "good"))
    held_out = scored(table, model).where("doc_id >= 400")
    assert held_out.where((F.col("quality_score") >= 0.5) == (F.col("good") == 1)).count() >= 195


@pytest.mark.parametrize("operator", [near_duplicates, lambda d: repeated_passages(d)[0], without_repeats])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).collect() == []


def test_quality_of_odd_rows_and_empty_tables(spark):
    """Null texts, an existing column of the score's name, labels of one kind only, and no rows at all."""
    rows = [(i, None if i % 7 == 0 else "good words here" if i % 2 else "bad words there", None, None, "s", None, None, float(i), i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, SCHEMA + ", quality_score double, good int")
    labels = table.select("doc_id", "good")
    for known in (labels, labels.where("good = 1"), labels.where("false")):
        got = scored(table, fit(table, known), score="fresh")
        assert got.columns == [*table.columns, "fresh"]
        assert got.where("quality_score = doc_id and fresh between 0 and 1").count() == 80
    assert scored(table.where("false"), fit(table.where("false"), labels)).count() == 0


def test_every_unlabelled_document_can_teach(spark):
    """A word that no labelled document has is learned from documents of which the page view is sure."""
    rows = [(i, f"plain text {'junk' if i < 200 and i % 2 else ''}", None, None, "ab"[i % 2], None, 1, 1 - i % 2) for i in range(400)]
    rows += [(1000 + i, f"plain text {'novel' if i % 2 else ''}", None, None, "ab"[i % 2], None, 1, None) for i in range(400)]
    table = spark.createDataFrame(rows, SCHEMA + ", good int")
    probe = spark.createDataFrame([(1, "plain text novel"), (2, "plain text")], "doc_id long, text string").selectExpr("*", "'c' as source", "'' as lang", "1L as n_chars")
    model = fit(table, table.where("good is not null").select("doc_id", "good"))
    assert model["text"].any()
    score = {r.doc_id: r.quality_score for r in scored(probe, model).collect()}
    assert score[1] < score[2]
