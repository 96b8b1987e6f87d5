"""Learned scores: exact laws, brute force and held-out accuracy, on texts made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallo.llm.quality_model import (
    fit_quality_model,
    keep_good_documents,
    quality_score,
    rising_curve,
    statistics_column,
)
from tallo.llm.toxicity_neighbours import Index, build_index, toxicity
from tallo.llm.url_filter import judge_urls, labelled_urls

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no") for b in ("ran", "sil", "tov", "wek", "zum", "pa")]


def prose(rng: random.Random, n: int = 80) -> str:
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def test_neighbours_equal_brute_force():
    rng = np.random.Generator(np.random.PCG64(4))
    terms = np.arange(10, 40, dtype=np.uint64)
    examples = [(i, i % 2, np.sort(rng.choice(terms, 6, replace=False)), rng.integers(1, 5, 6)) for i in range(500)]
    index = Index(terms, rng.uniform(1, 3, 30), examples)
    place = {int(e): k for k, e in enumerate(index.ids)}
    for _ in range(40):
        t, w = index.vector(np.sort(rng.choice(terms, 5, replace=False)), rng.integers(1, 5, 5))
        found, scores = index.nearest(t, w, 15)
        query, all_scores = np.zeros(30), np.zeros(500)
        query[t] = w
        for e, _, h, n in examples:
            et, ew = index.vector(h, n)
            all_scores[place[e]] = query[et] @ ew
        assert np.allclose(scores, np.sort(all_scores)[::-1][:15])
        assert np.allclose(all_scores[found], scores)


def test_toxicity_on_unseen_texts(spark):
    rng, bad = random.Random(8), ["gragh", "blorx", "snarf"]  # invented insults
    rows = []
    for i in range(300):
        toxic = int(i % 5 == 0)
        rows.append((i, prose(rng) + (" " + " ".join(rng.choices(bad, k=4)) if toxic else ""), toxic))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, y int")
    index = build_index(docs, docs.where("doc_id % 3 <> 0 and doc_id < 300").select("doc_id", "y"))
    for r in docs.withColumn("t", toxicity("text", index)).collect():
        assert (r.t.score >= 0.3) == bool(r.y), r
    nothing = build_index(docs, docs.where("y = 0").select("doc_id", "y"))
    assert docs.select(F.max(toxicity("text", nothing)["score"])).first()[0] < 0.3


def test_quality_on_unseen_texts(spark):
    rng, rows = random.Random(9), []
    for i in range(400):
        good = int(i % 4 > 0)
        rows.append((i, prose(rng) if good else " ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=60)), good))
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, quality int")
    known = docs.where("doc_id < 250").select(statistics_column("text").alias("x"), F.col("quality").alias("y"))
    scored = docs.withColumn("s", quality_score(statistics_column("text"), fit_quality_model(known))).collect()
    assert all((r.s >= 0.3) == bool(r.quality) for r in scored if r.doc_id is not None)
    assert all(0 <= r.s <= 1 for r in scored)
    assert fit_quality_model(known.where("y = 1")) == 1.0
    unlabelled = docs.select("doc_id", "quality").where("false")
    assert keep_good_documents(docs, unlabelled).count() == docs.count()


def test_url_rules_and_model(spark):
    rows = [("https://www.Example.NET/en/1", "example.net/en/", "allow"), ("http://x.example.net/de/", "net/", "block"),
            ("http://example.com/de/?q=/", "example.com/de/", "block"), ("http://a.org/fr/x#y", "org/fr/", "allow"),
            ("http://notexample.com/de/", None, None), (None, None, None), ("no-scheme.net/", None, None)]
    pages = spark.createDataFrame(rows, "url string, wanted string, outcome string")
    for r in judge_urls(pages, labelled_urls(spark)).collect():
        assert r.rule == r.wanted and r.verdict in ("allow", "block")
        assert r.outcome is None or r.verdict == r.outcome
    known = judge_urls(labelled_urls(spark), labelled_urls(spark), rules=()).collect()
    assert all((r.verdict == "block") == bool(r.label) for r in known)


def test_isotonic_curve_pools_what_falls():
    points, means = rising_curve([(0.3, 0, 1), (0.1, 0, 2), (0.2, 1, 1), (0.5, 1, 1), (0.4, 1, 2), (0.9, 2, 2)])
    assert points.tolist() == [0.1, 0.1, 0.2, 0.4, 0.5, 0.9]
    assert means.tolist() == [0, 0, 0.5, 0.5, 1, 1]
