"""Removal of repeated passages against a scan of all strings, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tallo.llm import suffix_dedup
from tallo.llm.suffix_dedup import anchored_runs, common_prefixes, remove_repeated_passages, suffix_array
from tallo.llm.textarrays import Texts, hashes_at, rolling_hashes, running_sums

SCHEMA = "doc_id long, text string, kept string, n_bytes int"


def expected(rows, width=50):
    texts = [(2**63 - 1 if i is None else i, (text or "").encode()) for i, text, *_ in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - width + 1):
            first[text[at:at + width]] = min(i, first.get(text[at:at + width], i))
    out = []
    for (i, text), row in zip(texts, rows):
        gone = [False] * len(text)
        for at in range(len(text) - width + 1):
            if first[text[at:at + width]] < i:
                gone[at:at + width] = [True] * width
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((row[0], len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


def invented(seed: int):
    rng = random.Random(seed)
    words = ["año", "casa", "río", "tree", "\x00", "of", "plant", "seed", "water", "\n", "sol"]
    passages = [" ".join(rng.choices(words, k=rng.choice([9, 12, 30, 80]))) for _ in range(6)]
    rows = []
    for i in range(80):
        parts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(3)]
        parts.insert(rng.randrange(3), rng.choice(passages))
        rows.append((i * 3, rng.choice(["", " "]).join(parts), "x", 1))
    copy = (1000, rows[4][1], "x", 1)
    return rows + [copy, copy, (1000, rows[5][1][7:], "x", 1), (None, rows[6][1], "x", 1), (None, None, None, None),
                   (1001, "", "x", 1), (1002, "ab" * 400, "x", 1), (1003, "z" + "ab" * 300, "x", 1)]


@pytest.mark.parametrize("shard_rows", [2, 2_000])
def test_equals_a_scan_of_all_strings(spark, monkeypatch, shard_rows):
    """With two stretches to a shard, nearly all text around shared anchors is compared across shards."""
    monkeypatch.setattr(suffix_dedup, "SHARD_ROWS", shard_rows)
    rows = invented(shard_rows)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()), key=str) == \
        expected(rows)


def test_very_long_text(spark):
    """A text longer than the slices it is read in, and a copy of its middle."""
    long = "".join(random.Random(4).choices("abcdefgh ", k=5_000_000))
    rows = spark.createDataFrame([(1, long, "x", 1), (2, "#" + long[2_000_000:2_200_000] + "#", "x", 1)], SCHEMA)
    found = {r.doc_id: (r.n_removed, r.n_spans, len(r.kept)) for r in remove_repeated_passages(rows).collect()}
    assert found == {1: (0, 0, 5_000_000), 2: (200_000, 1, 2)}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_suffix_array_and_common_prefixes():
    rng = random.Random(1)
    for size in (1, 2, 9, 200, 1500):
        text = bytes(rng.choices([0, 1, 255], k=size))
        order = suffix_array(np.frombuffer(text, np.uint8))
        assert list(order) == sorted(range(size), key=lambda i: text[i:])
        shared = common_prefixes(np.frombuffer(text, np.uint8), order, 30)
        for k in range(1, size):
            a, b = text[order[k - 1]:], text[order[k]:]
            assert shared[k] == next((i for i in range(30) if a[i:i + 1] != b[i:i + 1] or not a[i:i + 1]), 30)


def test_stretches_cover_every_string_once():
    """Also in texts that are too short, and where one anchor serves more strings than a stretch may hold."""
    rng = random.Random(3)
    rows = ["".join(rng.choices("abc ", k=k)) for k in (0, 49, 50, 51, 700, 3)] + ["x" * 400]
    texts = Texts.of(pa.array(rows))
    _, stretch, text, start, end = anchored_runs(texts)
    covered = sorted((t, at - texts.starts[t]) for t, a, b in zip(text, start, end) for at in range(a, b - 49))
    assert covered == [(t, at) for t, row in enumerate(rows) for at in range(len(row) - 49)]
    assert (end - start < 100).all()
    sums, places = running_sums(texts.data), np.array([0, 7, 300])
    assert (hashes_at(sums, places, 50) == rolling_hashes(texts.data, 50)[places]).all()
