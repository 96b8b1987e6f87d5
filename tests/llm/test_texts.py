"""Tokens, archives, plain counts and benchmark passages against simple versions, on texts made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import pytest

from tallo.llm.byte_bpe import Vocabulary, decoded, encode, read_ranks
from tallo.llm.decontaminate import best_match, with_leaks
from tallo.llm.fertility_rules import judge_fertility
from tallo.llm.warc import read_archives, write_archives

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 10), (40, 12), (7, 3)])
def test_tokens_round_trip_in_chunks(spark, chunk, overlap):
    rng = random.Random(5)
    texts = [None, "", " ", "a" * 300, "  two  spaces\n\n\nand it's 12345678901 über 😀 " * 9, " " * 90 + "x",
             "".join(rng.choices("ab c\n'1.é漢", k=700))]
    docs = spark.createDataFrame(list(enumerate(texts)), "ids2 int, text string").withColumnRenamed("ids2", "row")
    tokens = encode(docs, RANKS, chunk_chars=chunk, overlap_chars=overlap)
    rows = {r.row: r for r in tokens.withColumn("back", decoded("ids", RANKS)).collect()}
    direct = Vocabulary(read_ranks(RANKS)).encoding
    for i, text in enumerate(texts):
        assert rows[i].ids == direct.encode_ordinary(text or "")
        assert bytes(rows[i].back) == (text or "").encode()


def test_archives_round_trip_over_any_split(spark, scratch_dir):
    rng = random.Random(3)
    noise = "".join(map(chr, rng.choices(range(1, 0x2FF), k=60_000)))
    pages = [(1, "http://a.example/x", "<p>" + "same page " * 30), (0, "http://a.example/y", "<p>" + "same page " * 30),
             (2, None, None), (3, "", "short"), (4, "http://b.example/", "short"), (5, "http://c.example/", noise),
             (6, "http://a.example/z", "<p>" + "same page " * 30), (7, "u", "WARC/1.1\r\n\r\nno record\r\n\r\n" * 20)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), scratch_dir + "/w")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1000", "7777", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = {r.page_id: r for r in read_archives(spark, scratch_dir + "/w").collect()}
            assert len(found) == len(pages)
            for i, _, html in pages:
                body, copy = (html or "").encode(), i in (1, 6)
                assert (found[i].payload_bytes, found[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
                assert (found[i].record_type, found[i].refers_to) == (("revisit", 0) if copy else ("response", None))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_archive_whose_records_hold_the_magic_bytes(spark, scratch_dir):
    inner = gzip.compress(b"inner", mtime=0)
    records = [b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\n%s" % (
        i, len(body), body) for i, body in enumerate([b"H\r\n\r\n" + inner * 40, b"H\r\n\r\nplain", b"H\r\n\r\n" + inner])]
    os.makedirs(scratch_dir + "/w")
    with open(scratch_dir + "/w/stored.warc", "wb") as file:  # stored, not packed: the magic bytes stay visible
        file.write(b"".join(gzip.compress(r, 0, mtime=0) for r in records))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("64", "300", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = {r.page_id: bytes(r.payload) for r in read_archives(spark, scratch_dir + "/w").collect()}
            assert found == {0: inner * 40, 1: b"plain", 2: inner}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_edit_distance_inside_a_text():
    def simple(pattern: str, text: str) -> int:
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            last, row[0] = row[0], i
            for j, t in enumerate(text, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (p != t))
        return min(row)

    rng = random.Random(1)
    for _ in range(300):
        pattern, text = ("".join(rng.choices("abc", k=rng.randrange(1, n))) for n in (12, 30))
        assert best_match(pattern, text)[0] == simple(pattern, text)


def test_changed_benchmark_passages_are_found(spark):
    item = "Which of the seven invented rivers flows past the old mill, and why does it never freeze in winter?"
    changed = item.replace("seven", "sevan").replace("mill, and", "mill and").upper()
    docs = [(1, "Before. " + item + " After."), (2, changed), (3, "Which of the rivers flows past a new mill?"), (4, None),
            (5, ""), (None, item)]
    bench = spark.createDataFrame([(9, item), (9, item), (8, None), (7, "tiny"), (None, item)], "item_id long, text string")
    rows = with_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {r.doc_id: {(x.item_id, x.distance) for x in r.leaks} for r in rows} == {
        1: {(9, 0)}, 2: {(9, 1)}, 3: set(), 4: set(), 5: set(), None: {(9, 0)}}


def test_plain_counts_and_verdicts(spark):
    good = " ".join(f"word{i} and" for i in range(60))
    rows = [(1, good, "en"), (2, "a b c\n \na b c\n# a b\n#", None), (3, None, "en"), (4, "", None), (5, "x y z " * 50, "en")]
    found = {r.doc_id: r for r in judge_fertility(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                                  PIECES).collect()}
    assert tuple(found[2])[1:6] == (10, 10, 2, 1, 6)
    assert [found[i].base_failed for i in range(1, 6)] == [False, True, True, True, True]
    assert [found[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert found[3].n_words == 0


def test_texts_that_fit_the_tokeniser_badly_are_rejected(spark):
    """Ordinary words, and the same with two strings of consonants made up for the test."""
    rng = random.Random(4)
    words = ("the people of this small town work every day and then they walk home along the river with their friends "
             "before night comes again").split()
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    texts.append(" ".join([*rng.choices(words, k=78), "gxzqkw", "bdfxqz"]))
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.kept for r in judge_fertility(docs, PIECES).collect()}
    assert not found.pop(40)
    assert sum(found.values()) >= 38
