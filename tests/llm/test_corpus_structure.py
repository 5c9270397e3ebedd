"""Shards, filter audits and conversation repair against plain brute-force versions, on rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from fxloom.llm import jobs, sql
from fxloom.llm.conversations import repaired, transcript_digests
from fxloom.llm.filter_audit import filter_audit
from fxloom.llm.ordering import numbered
from fxloom.llm.sharding import interleaved, write_shards

DOCS = "doc_id long, text string, source string, shard string, place string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, f"text {i % 90}", "hot" if i % 3 else rng.choice("abc"), "old", "x") for i in range(400)]
    rows += [rows[5]] * 40 + [(None, None, None, None, None)] * 3 + [(7, "", "a", "old", "x"), (8, "word " * 50_000, "b", "old", "x")]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_shards_hold_every_row_and_the_same_mixture(docs):
    rows = interleaved(docs, 7).collect()
    assert Counter((r.doc_id, r.text, r.source, r.place) for r in rows) == Counter((r.doc_id, r.text, r.source, r.place) for r in docs.collect())
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        sources[r.source][r.shard] += 1
    sizes = {len(s) for s in slots.values()}
    assert set(slots) == set(range(7)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for counts in sources.values():
        assert all(abs(counts[k] - sum(counts.values()) / 7) <= 1 + len(sources) / 2 for k in range(7))


def test_shards_do_not_depend_on_partitions_but_on_the_seed(docs):
    def places(df, seed):
        return Counter((r.doc_id, r.shard, r.slot) for r in interleaved(df, 7, seed=seed).select("doc_id", "shard", "slot").collect())

    assert places(docs, 1) == places(docs.repartition(2), 1) != places(docs, 2)


def test_more_shards_than_rows_and_no_rows(docs):
    few = interleaved(docs.where("doc_id < 3"), 24).collect()
    assert [r.slot for r in few] == [0, 0, 0] and len({r.shard for r in few}) == 3
    assert interleaved(docs.where("false"), 24).count() == 0


def test_written_shards_keep_their_rows_in_order(spark, docs, tmp_path):
    write_shards(interleaved(docs, 4), f"{tmp_path}/shards")
    for k in range(4):
        files = sorted((tmp_path / "shards" / f"shard={k}").glob("*.parquet"))
        slots = [r.slot for f in files for r in spark.read.parquet(str(f)).collect()]
        assert slots == list(range(len(slots)))


def test_places_follow_the_order(docs):
    got = [r.source for r in numbered(docs, ["source", F.desc("doc_id")], "at").orderBy("at").collect()]
    assert got == [r.source for r in docs.orderBy("source").collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filter_interactions_equal_a_simulation_in_sql(spark, data_dir, scale):
    tables = duckdb.connect()
    for name in ("documents", "labels"):
        tables.execute(f"create view {name} as from '{data_dir}/{scale}/{name}.parquet'")
    assert_same_rows(jobs.filter_interactions(spark, f"{data_dir}/{scale}"), tables.sql(sql.load("filter_interactions")))


def test_filter_interactions_of_odd_texts(spark, tmp_path):
    """Nulls, texts without words, copies of copies, long texts, and labels that repeat."""
    long = " ".join(f"w{i}" for i in range(60_000))
    texts = [None, "", " \n ", "a|b", "ÀÉ ABC", long, long, long, "x " * 300, "\t" + "y z " * 200 + "#"]
    rows = [(i, t, None if i % 2 else "s") for i, t in enumerate(texts)] + [(5, long, "s"), (5, long, "s"), (None, long, "s"), (None, "alone", "")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(0, 1, 0), (0, 0, 1), (6, 1, None), (None, 1, 1), (99, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    tables = duckdb.connect()
    for name in ("documents", "labels"):
        tables.execute(f"create view {name} as from '{tmp_path}/{name}.parquet/*.parquet'")
    assert_same_rows(jobs.filter_interactions(spark, str(tmp_path)), tables.sql(sql.load("filter_interactions")))


def test_filter_audit_of_three_filters_and_of_no_rows(spark):
    rows = spark.createDataFrame([("p", True, None, True), ("p", False, True, False), ("p", None, None, None)], "part string, x boolean, y boolean, z boolean")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in filter_audit(rows, "xyz", "part").collect()}
    assert len(got) == 18
    assert got["xyz", 1] == (2, 1, 0, 0, 3) and got["xyz", 2] == (1, 1, 0, 1, 6) and got["xyz", 3] == (1, 0, 1, 0, 3)
    assert filter_audit(rows.where("false"), "xyz", "part").count() == 0


# Chat turns, made up for these tests.
TEXTS = ["Hello.", "Why?", "It is", "Yes! ", " \n", "", None, "ok .\t"]
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", "", None]


def cheapest(turns):
    """Least (cost, audit, lines) over all edits of ``turns``, tried one by one."""
    seen, kinds = set(), []
    for role, text in turns:
        bare = (text or "").strip(" \t\n\v\f\r")
        drop = not bare or (role, text or "") in seen
        seen.add((role, text or ""))
        kinds.append((drop, 0 if drop or bare[-1] in ".!?" else 3))
    best = (4 * len(turns), "D" * len(turns), "")

    def extend(i, cost, audit, lines):
        nonlocal best
        shape = "".join((line[:1] if line[:1] != ":" else "-") for line in lines)
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", shape):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", shape):
            best = min(best, (cost, audit, "\n".join(lines)))
        for role in ("user", "assistant"):
            extend(i, cost + 3, audit + "I", [*lines, f"{role}:"])
        if i < len(turns):
            (drop, cut), (own, text) = kinds[i], turns[i]
            extend(i + 1, cost + 4, audit + "D", lines)
            if not drop:
                extend(i + 1, cost + cut, audit + "K", [*lines, f"{own or ''}:{text}"])
                for role in ("user", "assistant"):
                    extend(i + 1, cost + cut + 3, audit + "R", [*lines, f"{role}:{text}"])

    extend(0, 0, "", [])
    return best


def test_repairs_equal_a_search_through_all_edits(spark):
    rng = random.Random(5)
    made = {c: [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randrange(1, 6))] for c in range(250)}
    made[None] = [("user", "Hi."), ("assistant", "Yes.")]
    rows = [(c, n, role, text, "x", "y") for c, turns in made.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, audit string")
    audits, turns = repaired(conversations)
    digests = {r.conv_id: r.sha256 for r in transcript_digests(turns).collect()}
    got = {r.conv_id: (r.cost, r.audit, digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in audits.collect()}
    want = {c: cheapest(turns) for c, turns in made.items()}
    assert got == {c: (cost, audit, hashlib.sha256(lines.encode()).hexdigest()) for c, (cost, audit, lines) in want.items()}


def test_fault_counts_ties_and_a_long_conversation(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", "no end"), (1, 9, "user", ""), (1, 9, "user", "")]
    rows += [(2, n, "user" if n % 2 == 0 else "assistant", f"Turn {n}.") for n in range(10_000)] + [(3, None, None, None)]
    audits, turns = repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in audits.collect()}
    # By turn, then role: user, assistant, user, user, user.
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].cut_off, got[1].illegal, got[1].cost) == (5, 2, 1, 1, 2, 15)
    assert (got[2].gaps, got[2].cost, got[2].audit) == (0, 0, "K" * 10_000)
    assert (got[3].gaps, got[3].blank, got[3].audit) == (0, 1, "D")
    text = "\n".join(f"{'user' if n % 2 == 0 else 'assistant'}:Turn {n}." for n in range(10_000))
    assert {r.conv_id: r.sha256 for r in transcript_digests(turns).collect()}[2] == hashlib.sha256(text.encode()).hexdigest()


def test_no_conversations(spark):
    audits, turns = repaired(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.count() == turns.count() == transcript_digests(turns).count() == 0
