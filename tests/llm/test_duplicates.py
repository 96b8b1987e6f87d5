"""Near-duplicate documents and repeated lines against brute force, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from tallo.llm import jaccard_join
from tallo.llm.jaccard_join import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, doc string, key int"


def invented(seed: int) -> list[tuple[int | None, str | None, str, int]]:
    rng, texts = random.Random(seed), []
    words = [f"w{i}" for i in range(400)]
    shared = rng.choices(words, k=30)
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([1, 3, 4, 5, 6, 7, 9, 12, 20, 33, 60, 150, 400]))
        texts.append(base + shared * (rng.random() < 0.3))
        for _ in range(rng.randrange(4)):
            copy = list(texts[-1])
            for _ in range(rng.randrange(1 + len(copy) // 30 + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy + rng.choices(words, k=rng.randrange(3)))
    rows = [(i, rng.choice([" ", "\t", "\n"]).join(t), "x", 1) for i, t in enumerate(texts)]
    n = len(rows)
    return rows + [(n, None, "x", 1), (n + 1, "", "x", 1), (n + 2, " \n ", "x", 1), (None, rows[0][1], "x", 1), rows[3],
                   (n + 3, rows[5][1].upper(), "x", 1)]


def components(rows) -> dict[int, int]:
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets if i is not None}
    changed = True
    links = [(a, b) for a in label for b in label if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_brute_force(spark, seed):
    rows = invented(seed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = near_duplicates(docs).collect()
    expected = components(rows)
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*expected.values(), None}


@pytest.mark.parametrize("block", [None, 70])
def test_large_group_of_edited_copies_is_connected_completely(spark, monkeypatch, block):
    """Also when the group is compared in many small blocks."""
    if block:
        monkeypatch.setattr(jaccard_join, "BLOCK_SIGNATURES", block)
        monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block // 2)
    rng = random.Random(7)
    base, rows = [f"w{i}" for i in range(204)], []
    for i in range(600):
        copy = list(base)
        for at in rng.sample(range(204), 1 if rng.random() < 0.03 else 4):
            copy[at] = f"edit{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy), "x", 1))
    expected = components(rows)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
