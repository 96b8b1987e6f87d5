"""Repair of role order against a search of all edits.  All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from tallo.llm.conversation_repair import repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string, edit int"


def cheapest(turns):
    """Lowest cost and first audit over all edits with at most two insertions."""
    best = []

    def go(at, roles, cost, audit, inserted):
        if best and cost > best[0][0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best[:] = [min([*best, (cost, audit)])]
        if inserted < 2:
            for role in "ua":
                go(at, roles + role, cost + 5, audit + "I", inserted + 1)
        if at < len(turns):
            initial, fault = turns[at]
            go(at + 1, roles, cost + 2, audit + "D", inserted)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                go(at + 1, roles + initial, cost + extra, audit + "K", inserted)
                for role in "ua":
                    go(at + 1, roles + role, cost + extra + 1, audit + "R", inserted)

    go(0, "", 0, "", 0)
    return best[0]


def test_equals_a_search_of_all_edits(spark):
    rng, rows, turns = random.Random(2), [], {}
    for conv in range(150):
        turns[conv] = []
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant"])
            fault = rng.choice([None, None, None, "blank", "truncated"])
            text = {None: f"Text {turn}. ", "blank": "\n", "truncated": f"Text {turn}"}[fault]
            turns[conv].append((role[0], fault))
            rows.append((conv, turn * 2, role, text, "x", 1))
    found = {r.conv_id: r for r in summarize_repairs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert {c: (r.cost, r.audit) for c, r in found.items()} == {c: cheapest(t) for c, t in turns.items()}
    for conv, seen in turns.items():
        pairs = [a[0] + b[0] for a, b in zip(seen, seen[1:])]
        assert found[conv].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert found[conv].gaps == len(seen) - 1


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi.", "x", 1), (1, 3, "assistant", "Yes!", "x", 1), (1, 3, "assistant", "Yes!", "x", 1),
            (None, 1, "user", "Why?", "x", 1), (2, None, None, None, "x", 1)]
    found = {r.conv_id: r for r in summarize_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].audit, found[1].duplicate, found[1].gaps) == ("KKD", 1, 0)
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes!").hexdigest()
    assert (found[2].audit, found[2].blank, found[None].audit) == ("D", 1, "D")
    turns = repair_conversations(spark.createDataFrame(rows, SCHEMA)).where("conv_id = 1").orderBy("place").collect()
    assert [(r.place, r.edit, r.fault, r.role) for r in turns] == [
        (1, "K", None, "user"), (2, "K", None, "assistant"), (3, "D", "duplicate", "assistant")]
    empty = spark.createDataFrame([], SCHEMA)
    assert summarize_repairs(empty).collect() == repair_conversations(empty).collect() == []


def test_long_conversation_with_a_long_text(spark):
    """20,000 turns in order stay as they are; a turn in the wrong role in the middle costs one edit."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x", 1) for i in range(20_000)]
    rows[10_001] = (1, 10_001, "user", "long " * 200_000 + ".", "x", 1)
    found = summarize_repairs(spark.createDataFrame(rows, SCHEMA)).first()
    assert (found.cost, found.audit) == (1, "K" * 10_001 + "R" + "K" * 9_998)
