"""Toxicity by the nearest labelled examples: exact TF-IDF cosine over a block-max inverted index.

Terms that are clearly more frequent under one label make up the vocabulary.  The examples' vectors lie in an inverted
index whose postings are grouped in blocks of examples; the largest weight of each term in a block bounds the
similarity of everything in it.  Blocks are scored from the highest bound down, until no bound reaches the worst of
the neighbours found, so the neighbours are exact.  They vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .textarrays import Texts, find_words, hash_windows, hash_words

MAX_EXAMPLES = 20_000
MAX_TERMS = 1024
MIN_Z = 5.0  # standard errors between a term's share under both labels
MIN_SHARE = 0.01  # of the examples under one label that hold a term
NEIGHBOURS = 15
BLOCK = 64
TOXIC_FROM = 0.3
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def term_counts(texts: Texts, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct lower-case words (of the sorted ``terms``, if given) of each text as (text index, hash, count)."""
    words = find_words(texts, _BREAKS)
    hashes, text = hash_words(texts, words), words.text
    if terms is not None:
        known = np.append(terms, 0)[np.searchsorted(terms, hashes)] == hashes
        hashes, text = hashes[known], text[known]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[:len(text)])
    return text[new], hashes[new], np.diff(np.append(new, len(text)))


class Index:
    """Examples by term and block, small enough to be sent to every task: its size is bounded by MAX_EXAMPLES."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, examples: list[tuple[int, int, np.ndarray, np.ndarray]]):
        self.terms, self.idf = terms, idf
        vectors = [(e, y, *self.vector(h, n)) for e, y, h, n in examples]
        empty = [y for _, y, t, _ in vectors if not len(t)]
        labels = [y for _, y, _, _ in vectors]
        share = (sum(labels) + 1) / (len(labels) + 2)
        self.unmatched = (sum(empty) + share) / (len(empty) + 1)  # score of a text without any term
        full = sorted((x for x in vectors if len(x[2])), key=lambda x: (x[2][np.argmax(x[3])], x[0]))
        self.ids = np.array([x[0] for x in full], np.int64)
        self.labels = np.array([x[1] for x in full], float)
        term = np.concatenate([x[2] for x in full] or [np.zeros(0, int)])
        weight = np.concatenate([x[3] for x in full] or [np.zeros(0)])
        example = np.repeat(np.arange(len(full)), [len(x[2]) for x in full])
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        blocks = -(-len(full) // BLOCK)
        self.edges = np.searchsorted(term[order] * (blocks + 1) + self.example // BLOCK,
                                     np.arange(len(terms))[:, None] * (blocks + 1) + np.arange(blocks + 1))
        self.highest = np.zeros((len(terms), blocks))
        np.maximum.at(self.highest, (term, example // BLOCK), weight)

    def vector(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.terms, hashes), max(len(self.terms) - 1, 0))
        known = self.terms[at] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
        weight = (1 + np.log(counts[known])) * self.idf[at[known]]
        return at[known], weight / max(np.sqrt((weight**2).sum()), 1e-12)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples (ties: the first in the index) and their similarities, best first."""
        bounds = weights @ self.highest[terms]
        found, scores = np.zeros(0, int), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(scores) == k and bounds[b] < scores[-1] - 1e-12:
                break
            similar = np.zeros(BLOCK)
            for t, w in zip(terms, weights, strict=True):
                part = slice(self.edges[t, b], self.edges[t, b + 1])
                similar[self.example[part] - b * BLOCK] += w * self.weight[part]
            hit = np.flatnonzero(similar)
            found, scores = np.append(found, hit + b * BLOCK), np.append(scores, similar[hit])
            best = np.lexsort((found, -np.round(scores, 12)))[:k]
            found, scores = found[best], scores[best]
        return found, scores

    def judge(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[float, list[dict]]:
        """Share of similarity that votes toxic, drawn slightly to the score of texts without terms, and evidence."""
        terms, weights = self.vector(hashes, counts)
        found, scores = self.nearest(terms, weights, NEIGHBOURS) if len(terms) and len(self.ids) else ([], np.zeros(0))
        if not len(found):
            return self.unmatched, []
        score = (scores @ self.labels[found] + self.unmatched) / (scores.sum() + 1)
        return float(min(score, 1)), [{"example": int(self.ids[i]), "similarity": float(s), "label": int(self.labels[i])}
                                      for i, s in zip(found[:3], scores[:3], strict=True)]


def _copy_mark(column: pa.Array) -> pa.Array:
    """The smallest hash of five words in a row: near copies mostly share it, other texts do not."""
    out = []
    for _, texts in Texts.of(column).slices():
        words, marks = find_words(texts), np.zeros(len(texts), np.uint64)
        if len(words.starts):
            runs, at = hash_windows(hash_words(texts, words), words, 5)
            text = words.text[at]
            first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
            marks[text[first]] = np.minimum.reduceat(runs, first)
        out.append(marks.astype(np.int64))
    return pa.array(np.concatenate(out) if out else np.zeros(0, np.int64))


def _rows_of_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in Texts.of(batch.column(2)).slices():
            text, hashes, counts = term_counts(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text + first)), batch.column(1).take(pa.array(text + first)),
                 pa.array(hashes.astype(np.int64)), pa.array(counts.astype(np.int64))], ["example", "y", "term", "n"])


def _document_frequency(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros(len(terms) + 1, np.int64), 0
        for batch in batches:
            docs += len(batch)
            for _, texts in Texts.of(batch.column(0)).slices():
                total[:-1] += np.bincount(np.searchsorted(terms, term_counts(texts, terms)[1]), minlength=len(terms))
        total[-1] = docs
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "docs"])

    return run


def build_index(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Index:
    """Index the labelled documents (``doc_id``, ``y`` 0 or 1), at most about ``max_examples``, chosen by a hash of the id.

    Of near copies with the same label only one is used, lest their words pass for telling ones.  Document frequencies for the TF-IDF weights are counted over all of ``docs``.
    """
    labels = labels.where("y in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
    n = labels.count()
    labels = labels.where(F.expr("pmod(xxhash64(doc_id), 1000000)") < 1_000_000 * min(1.0, max_examples / max(n, 1)))
    chosen = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id") \
        .withColumn("mark", F.arrow_udf(_copy_mark, "long")("text"))
    alone = materialize(chosen.groupBy("mark", "y").agg(F.min("doc_id").alias("doc_id")).drop("mark").dropDuplicates(["doc_id"]))
    chosen = materialize(docs.select("doc_id", "text").join(F.broadcast(alone), "doc_id")
                         .select("doc_id", F.col("y").cast("int").alias("y"), "text")
                         .mapInArrow(_rows_of_terms, "example long, y int, term long, n long").dropDuplicates(["example", "term"]))
    size = {int(r.y): r.n for r in alone.groupBy("y").agg(F.count("*").alias("n")).collect()}
    a, b = size.get(1, 0), size.get(0, 0)
    if not a or not b:
        known = [(i, int(bool(a)), np.zeros(0, np.uint64), np.zeros(0, int)) for i in range(a + b)]
        return Index(np.zeros(0, np.uint64), np.zeros(0), known)
    z = f"abs(p / {a} - (docs - p) / {b}) / sqrt(docs / {a + b} * (1 - docs / {a + b} + 1e-9) * {1 / a + 1 / b})"
    terms = chosen.groupBy("term").agg(F.count("*").alias("docs"), F.sum("y").alias("p")).where("docs >= 5") \
        .withColumn("z", F.expr(z)).where(
            (F.col("z") >= MIN_Z) & F.expr(f"greatest(p / {a}, (docs - p) / {b}) >= {MIN_SHARE}")).orderBy(F.desc("z"), "term").limit(MAX_TERMS)
    # sorted as unsigned numbers, as the searches below expect
    hashes = np.sort(np.array([r.term for r in terms.collect()], np.int64).astype(np.uint64))
    if not len(hashes):
        return Index(hashes, np.zeros(0), [(r.example, r.y, hashes, np.zeros(0, int)) for r in
                                           chosen.select("example", "y").distinct().collect()])
    frequency = dict(docs.select("text").mapInArrow(_document_frequency(hashes), "term long, docs long")
                     .groupBy("term").agg(F.sum("docs")).collect())
    total = frequency[len(hashes)]
    idf = np.log((1 + total) / (1 + np.array([frequency[i] for i in range(len(hashes))]))) + 1
    wanted = F.col("term").isin([int(h) for h in hashes.astype(np.int64)])
    rows = chosen.groupBy("example", "y").agg(
        F.collect_list(F.when(wanted, F.struct("term", "n"))).alias("terms")).toLocalIterator()
    return Index(hashes, idf, [(r.example, r.y, np.array([t.term for t in r.terms], np.int64).astype(np.uint64),
                                np.array([t.n for t in r.terms], int)) for r in rows])


def toxicity(text: str, index: Index):
    """A column with ``score`` (0 to 1) and ``evidence``: the closest examples, their similarity and label."""
    item = pa.struct([("example", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())])
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(item))])

    def run(column: pa.Array) -> pa.Array:
        out = []
        for _, texts in Texts.of(column).slices():
            text, hashes, counts = term_counts(texts, index.terms)
            at = np.searchsorted(text, np.arange(len(texts) + 1))
            out += [index.judge(hashes[a:b], counts[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        return pa.array([{"score": s, "evidence": e} for s, e in out], kind)

    return F.arrow_udf(run, "struct<score: double, evidence: array<struct<example: bigint, similarity: double, label: int>>>")(text)


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the labels (``held_out``: crc32(doc_id) mod 4 is 2) is never learned.

    Null and empty texts get the score of texts without any telling word; a null id counts as not held out.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.expr("crc32(cast(doc_id as string)) % 4 = 2"), F.lit(False))
    known = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("y"))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity("text", build_index(docs, known)).alias("t")) \
        .select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), "t.evidence")
