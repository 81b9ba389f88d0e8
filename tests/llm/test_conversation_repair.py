"""Repair of conversations against all possible edits; the chat turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

import pyarrow as pa
import pytest

from storelens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, step string, edit int"


def faults_of(turns):
    out, seen = [], set()
    for role, text in turns:
        words = (text or "").strip(" \t\n\v\f\r")
        key = (role or "", text or "")
        out.append("blank" if not words else "duplicate" if key in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add(key)
    return out


def cheapest(turns):
    """The least cost, the audit and the repaired lines, found by trying every edit with up to two insertions anywhere."""
    faults, best = faults_of(turns), None
    choices = [[("I" * k + e) for k in range(3) for e in ("D" if f in ("blank", "duplicate") else "DKR")] for f in faults]
    for edits in product(*choices, ["", "I", "II"]):
        cost, lines, rest = 0, [], iter(zip(turns, faults))
        for edit in "".join(edits):
            after = "assistant" if lines and lines[-1][0][0] == "u" else "user"
            if edit == "I":
                cost, lines = cost + 3, [*lines, (after, "")]
                continue
            (role, text), fault = next(rest)
            cost += {"D": 4, "K": 0, "R": 3}[edit] + 3 * (edit != "D" and fault == "truncated")
            lines += [] if edit == "D" else [(role or " " if edit == "K" else after, text)]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in lines)):
            found = (cost, "".join(edits), "\n".join(f"{r}:{t}" for r, t in lines))
            best = min(best or found, found)
    return best


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(5)
    texts = ["Hello.", "Yes!", "And then", "No? ", "", " \n", None, "Hm..\n", "Long " * 5000 + "end."]
    out = {i: [(draw.choice(["user", "assistant", "system", "user", "assistant", "tool", None]), draw.choice(texts))
               for _ in range(draw.randrange(1, 5))] for i in range(60)}
    return out | {None: [("user", "Hello."), ("user", "Hello."), ("assistant", "Yes!")]}


def test_edits_are_the_cheapest(spark, conversations):
    rows = [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    edits = repair.edit_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r.conv_id: r for r in repair.summarise(edits).collect()}
    assert set(got) == set(conversations)
    for conv_id, turns in conversations.items():
        cost, audit, lines = cheapest(turns)
        row, faults = got[conv_id], faults_of(turns)
        initials = [(r or "")[:1] for r, _ in turns]
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])) and row.gaps == 0


def test_turn_order_gaps_and_copies(spark):
    rows = [(1, 7, "assistant", "Yes."), (1, 3, "user", "Well?"), (1, 3, "user", "Well?"), (1, None, "system", "Be kind."),
            (2, None, "user", "Only this")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = repair.edit_turns(turns)
    got = {r.conv_id: r for r in repair.summarise(edits).collect()}
    assert (got[1].audit, got[1].gaps, got[1].duplicate, got[1].illegal) == ("KKDK", 3, 1, 1)
    assert (got[2].audit, got[2].gaps, got[2].cost) == ("D", 0, 4)
    lines = [(r.conv_id, r.role, r.text) for r in repair.repaired(edits).orderBy("conv_id", "step").collect()]
    assert lines == [(1, "system", "Be kind."), (1, "user", "Well?"), (1, "assistant", "Yes.")]
    assert repair.summarise(repair.edit_turns(turns.limit(0))).count() == 0


def test_a_long_conversation_is_spooled(monkeypatch):
    monkeypatch.setattr(repair, "SPOOL_BYTES", 1000)
    n = 20_000
    rows = [{"conv_id": 0, "turn": i, "role": "user" if i % 2 == 0 else "assistant", "text": f"{i}.", "fault": None} for i in range(n + 1)]
    rows[10]["role"] = "assistant"
    rows = [{**rows[0], "conv_id": 5}, *reversed(rows), {**rows[0], "conv_id": 7}]
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 3000], schema) for i in range(0, len(rows), 3000)]
    got = [r for batch in repair.repair(iter(batches)) for r in batch.to_pylist()]
    long = [r for r in got if r["conv_id"] == 0]
    assert [r["edit"] for r in long] == ["keep"] * 10 + ["rerole"] + ["keep"] * (n - 10) + ["insert"]
    assert [r["step"] for r in long] == list(range(n + 2)) and [r["turn"] for r in long[:-1]] == list(range(n + 1))
    assert [r["new_role"] for r in got if r["conv_id"] != 0] == ["user", "assistant"] * 2
