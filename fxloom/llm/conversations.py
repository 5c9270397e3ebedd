"""Cheapest repair of chat conversations whose turns are missing, repeated, blank, cut off or out of order.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. What a repair costs depends only on each turn's role and fault, so a conversation is reduced to a
signature of one letter per turn. Signatures share their endings in an automaton built from the end: a node
stands for one ending, and the cheapest way to finish from there is worked out once
for each state of the grammar, for all conversations that end so.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.ordering import numbered
from fxloom.llm.storage import stored

#: What an edit adds to the cost. Keeping a turn is free; a turn that was cut off costs CUT_OFF unless deleted.
INSERT = REROLE = CUT_OFF = 3
DELETE = 4

# Grammar states: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
# A conversation may end in states 0 and 3.
_KEEP = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})  # the state after keeping a turn of a role
_NEXT = (2, 2, 3, 2)  # the state after an inserted or changed turn
_ROLE = "uuau"  # the role of that turn

_SPACE = r"\x20\x09-\x0D"
#: Turns whose letters are gathered at once.
_STRETCH = 4096


@cache
def _node(letter: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """One more turn in front of an ending whose costs by state are ``after``.

    Returns the new cost from state 0, the costs of all states less that one, and
    each state's first edit. Of equally cheap edits the first in the alphabet
    wins; as an edit's letter settles what it does, that is the least audit as a whole.
    """
    best = []
    for state in range(4):
        edits = [(DELETE + after[state], "D")]
        if letter != "x":
            cut_off = CUT_OFF if letter.isupper() else 0
            edits.append((REROLE + cut_off + after[_NEXT[state]], "R"))
            if letter.lower() in _KEEP[state]:
                edits.append((cut_off + after[_KEEP[state][letter.lower()]], "K"))
        best.append(min(edits))
    for _ in best:  # one insertion may follow another
        best = [min(edit, (INSERT + best[_NEXT[state]][0], "I")) for state, edit in enumerate(best)]
    costs = [cost for cost, _ in best]
    return costs[0], tuple(c - costs[0] for c in costs), "".join(edit for _, edit in best)


_END = (0, (0, 2 * INSERT, INSERT, 0), ".II.")
_SCRIPTS = pa.schema([("signature", pa.large_string()), ("cost", pa.int64()), ("script", pa.large_string())])


def repair_scripts(reversed_signatures: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Each signature with its least cost and its edits, for signatures given from the end and in sorted order.

    Sorted from the end, signatures with a common ending follow each other, so the nodes of the last signature
    are all that is kept: those of the common ending are used again and none is built twice.
    Edits are K (keep), D (delete), U or A (change the role to user or assistant), u or a (insert one).
    """
    nodes, path = [_END], ""
    for signature in reversed_signatures:
        shared = len(commonprefix([path, signature]))
        del nodes[shared + 1 :]
        for letter in signature[shared:]:
            total, costs, _ = nodes[-1]
            more, costs, edits = _node(letter, costs)
            nodes.append((total + more, costs, edits))
        path = signature
        script, state, left = [], 0, len(signature)
        while (edit := nodes[left][2][state]) != ".":
            if edit == "K":
                state = _KEEP[state][signature[left - 1].lower()]
            elif edit != "D":
                edit = _ROLE[state] if edit == "I" else _ROLE[state].upper()
                state = _NEXT[state]
            script.append(edit)
            left -= edit.isupper()
        yield signature[::-1], nodes[-1][0], "".join(script)


def _script_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for row in repair_scripts(s for batch in batches for s in batch.column(0).to_pylist()):
        rows.append(row)
        size += len(row[0])
        if size > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCRIPTS)], schema=_SCRIPTS)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCRIPTS)], schema=_SCRIPTS)


def _joined(rows: Column, field: str) -> Column:
    return F.array_join(F.transform(F.array_sort(rows), lambda r: r[field]), "")


def _signatures(turns: DataFrame) -> DataFrame:
    """One row per conversation: its signature, its fault counts, and the place of its first turn."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.regexp_extract(text, rf"([^{_SPACE}])[{_SPACE}]*$", 1)
    rows = turns.select("conv_id", "turn", "place", role.alias("role"), "digest", last.alias("last"))
    first = turns.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    blank = F.col("last") == ""
    duplicate = ~blank & F.col("is_first").isNull()
    cut_off = ~blank & ~duplicate & ~F.col("last").rlike("[.!?]")
    initial = F.coalesce(F.nullif(F.left("role", F.lit(1)), F.lit("")), F.lit("-"))
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(blank | duplicate, "x").when(cut_off, F.upper(kind)).otherwise(kind)
    marked = rows.join(first, "place", "left").select(
        "conv_id", "turn", "place", kind.alias("kind"), letter.alias("letter"), blank.alias("blank"), duplicate.alias("duplicate"), cut_off.alias("cut_off")
    )
    marked = stored(marked, "corpus-turn-faults")
    faults = ["blank", "duplicate", "cut_off"]
    # In two steps, so that a very long conversation never has all its turns gathered as rows.
    stretches = marked.groupBy("conv_id", F.floor(F.col("place") / _STRETCH).alias("stretch")).agg(
        F.collect_list(F.struct("place", "letter", "kind")).alias("rows"), F.min("place").alias("first_place"), *[F.count_if(f).alias(f) for f in faults]
    )
    stretches = stretches.select("*", _joined(F.col("rows"), "letter").alias("letters"), _joined(F.col("rows"), "kind").alias("kinds"))
    whole = stretches.groupBy("conv_id").agg(
        F.collect_list(F.struct("stretch", "letters", "kinds")).alias("rows"), F.min("first_place").alias("first_place"), *[F.sum(f).alias(f) for f in faults]
    )
    kinds = _joined(F.col("rows"), "kinds")
    legal = F.regexp_count(kinds, F.lit("(?=su|ua|au)"))
    whole = whole.select(
        "conv_id", "first_place", *faults, (F.length(kinds) - 1 - legal).cast("long").alias("illegal"), _joined(F.col("rows"), "letters").alias("signature")
    )
    gap = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = marked.groupBy(F.col("conv_id").alias("of")).agg(F.coalesce(gap, F.lit(0)).cast("long").alias("gaps"))
    return whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")


def repaired(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns two tables:

    * one row per conversation: ``conv_id``, ``gaps`` (turn numbers missing between its first and last), the
      numbers of turns that are ``blank``, ``duplicate`` (role and text seen earlier) or ``cut_off`` (the text
      doesn't end in ``.``, ``!`` or ``?``), each turn counted for the first of these that it is; ``illegal`` (neighbours that may not
      follow each other); ``cost``; and ``audit``, the edits' initials in order: Keep, Rerole, Delete, Insert;
    * one row per turn of the repaired conversations: ``conv_id``, ``number`` (an array that sorts them), ``edit``, ``role`` and ``text``.

    Turns are taken by ``turn``, those without one first, ties by role and then by a hash of the text.
    Blank and duplicate turns are always deleted. Of equally cheap repairs the one with the least audit is taken. A null text counts as blank; a null or unknown role has to be changed
    or deleted. Rows without ``conv_id`` form one conversation. Other columns are left out. An empty table gives two empty ones.

    Texts never meet in one place: of a whole conversation only one letter per turn is gathered.
    """
    rows = conversations.select("conv_id", "turn", "role", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    turns = numbered(rows, ["conv_id", F.asc_nulls_first("turn"), "role", "digest"], "place")
    found = stored(_signatures(turns), "corpus-signatures")
    endings = found.select(F.reverse("signature").alias("ending")).distinct().repartitionByRange("ending").sortWithinPartitions("ending")
    scripts = stored(endings.mapInArrow(_script_batches, "signature string, cost long, script string"), "corpus-repairs")
    known = stored(found.join(scripts, "signature"), "corpus-audits")
    audits = known.select("conv_id", "gaps", "blank", "duplicate", "cut_off", "illegal", "cost", F.translate("script", "UAua", "RRII").alias("audit"))

    # One piece of the script for each turn, with the insertions before it; the last may have insertions only.
    pieces = known.select("conv_id", "first_place", F.posexplode(F.regexp_extract_all("script", F.lit("[ua]*[KDUA]|[ua]+$"), F.lit(0))).alias("n", "piece"))
    edits = pieces.select("conv_id", (F.col("first_place") + F.col("n")).alias("place"), F.posexplode(F.split("piece", "")).alias("within", "edit"))
    number = F.array("place", F.col("within").cast("long")).alias("number")
    role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant")
    inserted = edits.where("edit in ('u', 'a')").select("conv_id", number, F.lit("I").alias("edit"), role.alias("role"), F.lit("").alias("text"))
    staying = edits.where("edit in ('K', 'U', 'A')").drop("conv_id").join(turns, "place")
    staying = staying.select("conv_id", number, F.translate("edit", "UA", "RR").alias("edit"), F.coalesce(role, "role").alias("role"), "text")
    return audits, staying.unionByName(inserted)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` (hex) of each conversation's ``role:text`` lines, joined by newlines, in the order of ``number``.

    Turns stream through the hash one batch at a time, so a conversation of any length needs no more memory than another.
    Nulls count as empty.
    """
    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    lines = turns.select("conv_id", "number", line.cast("binary").alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "number")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return lines.select("conv_id", "line").mapInArrow(_digests, f"conv_id {kind}, sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    current, digest, kind = None, None, pa.null()
    done = []
    for batch in batches:
        kind = batch.column(0).type
        for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1)):
            if digest is None or conversation != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_buffer())
        if done:
            ids, hashes = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes, pa.string())], ["conv_id", "sha256"])
            done = []
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()], pa.string())], ["conv_id", "sha256"])
