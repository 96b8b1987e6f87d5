"""A learned quality score: random Fourier features of document statistics, ridge regression, isotonic calibration.

Cosines of random projections approximate a Gaussian kernel over the statistics of a text, so a linear model on them
can follow curved class borders.  Its normal equations are sums over examples: each partition adds up its own share,
and only matrices of fixed size meet.  An isotonic fit on examples that the ridge fit has not seen turns raw scores
into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .textarrays import LINE_BREAK, Texts, byte_counts, byte_set, find_words, hash_windows, hash_words, per_text, repeated

SUM_PARTITIONS = 16
REJECT_BELOW = 0.3
_BYTE_GROUPS = {
    "upper": byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digit": byte_set("0123456789"), "symbol": byte_set("#*$%&|<>"),
    "end": byte_set(".?!"), "shout": byte_set("!"), "pause": byte_set(",;:"), "other": byte_set("@/\\_=+~^{}[]()\"'`-"),
    "beyond ascii": np.arange(256) > 127,
}


def document_statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: lengths, shares of kinds of characters, and how much of the text repeats."""
    out = []
    for _, texts in Texts.of(column).slices():
        n, size = len(texts), np.maximum(texts.ends - texts.starts, 1)
        words, lines = find_words(texts), find_words(texts, LINE_BREAK)
        hashes = hash_words(texts, words)
        count = np.maximum(words.counts, 1)
        seen = repeated(hashes, words.text)[1]
        triples, at = hash_windows(hashes, words, 3)
        echoed = repeated(triples, words.text[at])[1]
        line_again = repeated(hash_words(texts, lines), lines.text)[1]
        groups = {k: byte_counts(texts, table) for k, table in _BYTE_GROUPS.items()}
        out.append(np.column_stack([
            np.log1p(words.counts), np.log1p(lines.counts), np.sqrt(size / count), groups["upper"] / size,
            np.sqrt(groups["symbol"] / count), np.sqrt(groups["shout"] / count), groups["end"] / count,
            groups["pause"] / count, np.sqrt(groups["digit"] / size), np.sqrt(groups["other"] / size),
            groups["beyond ascii"] / size, per_text(seen, words.text, n) / count,
            np.sqrt(per_text(echoed, words.text[at], n) / count),
            per_text(line_again, lines.text, n) / np.maximum(lines.counts, 1)]))
    return np.concatenate(out) if out else np.zeros((0, 14))


@dataclass
class QualityModel:
    """Everything that turns statistics into a score; a few hundred numbers."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_points: np.ndarray
    calibrated: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, z, np.ones(len(z))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1; a hundredth of the raw score keeps the order inside flat steps."""
        raw = self.raw(x)
        return np.clip(0.99 * np.interp(raw, self.raw_points, self.calibrated) + 0.01 * np.clip(raw, 0, 1), 0, 1)


def rising_curve(steps: list[tuple[float, float, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic fit of (value, sum of labels, count): neighbours that fall are pooled until the means only rise."""
    blocks: list[list[float]] = []  # first value, last value, sum, count
    for value, total, n in sorted(steps):
        blocks.append([value, value, total, n])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, last, total, n = blocks.pop()
            blocks[-1][1:] = [last, blocks[-1][2] + total, blocks[-1][3] + n]
    return np.array([b[k] for b in blocks for k in (0, 1)]), np.repeat([b[2] / b[3] for b in blocks], 2)


def _summed(rows: DataFrame, width: int, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``sums(statistics, labels)`` over all rows, with one array of fixed size from each of few partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
                total = total + sums(x, batch.column(1).to_numpy(zero_copy_only=False).astype(float))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

    parts = rows.select("x", "y").coalesce(SUM_PARTITIONS).mapInArrow(run, "part binary").collect()
    return np.sum([np.frombuffer(p.part) for p in parts], axis=0)


def statistics_column(text: str):
    """A Spark column with the statistics of a text column."""
    def run(column: pa.Array) -> pa.Array:
        return pa.array(list(document_statistics(column)), pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(text)


def fit_quality_model(examples: DataFrame, waves: int = 300, width: float = 4.0, ridge: float = 1e-3,
                      max_examples: int = 200_000, seed: int = 7) -> QualityModel | float:
    """Fit on rows ``x`` (from :func:`statistics_column`) and ``y`` (0 or 1).

    At most about ``max_examples`` rows are used, chosen by a hash of their values; a fifth of them calibrates.  If the
    examples do not show both labels, the result is the one score that all texts then get: the label seen, or 1.
    """
    examples = examples.where("y in (0, 1)").select("x", F.col("y").cast("double").alias("y"))
    examples = materialize(examples.withColumn("u", F.expr("pmod(xxhash64(x), 1000000)")))
    n, positive = examples.agg(F.count("*"), F.sum("y")).first()
    if not n or positive in (0, n):
        return 1.0 if not n else float(positive > 0)
    examples = examples.where(F.col("u") < 1_000_000 * min(1.0, max_examples / n))
    fit, held = examples.where("u % 5 <> 0"), examples.where("u % 5 = 0")
    dims = len(examples.first().x)
    moments = _summed(examples, dims, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))
    mean = moments[1:dims + 1] / moments[0]
    scale = np.sqrt(np.maximum(moments[dims + 1:] / moments[0] - mean**2, 0)) + 1e-6
    rng = np.random.Generator(np.random.PCG64(seed))
    model = QualityModel(mean, scale, rng.normal(size=(dims, waves)) / width, rng.uniform(0, 2 * np.pi, waves),
                         np.zeros(0), np.zeros(1), np.zeros(1))

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    m = waves + dims + 1
    total = _summed(fit, dims, normal_equations)
    gram = total[:m * m].reshape(m, m)
    model.weights = np.linalg.solve(gram + np.eye(m) * ridge * max(gram[-1, -1], 1), total[m * m:])
    raw = F.arrow_udf(lambda x: pa.array(model.raw(np.array(x.to_pylist()))), "double")
    bounded = F.least(F.greatest(raw("x"), F.lit(-1.0)), F.lit(2.0))  # at most 3,001 steps
    steps = held.select(F.round(bounded, 3).alias("raw"), "y").groupBy("raw").agg(F.sum("y"), F.count("*")).collect()
    model.raw_points, model.calibrated = rising_curve([tuple(s) for s in steps]) if steps else (np.arange(2.0), np.arange(2.0))
    return model


def quality_score(x: str, model: QualityModel | float):
    """A Spark column with the score of a column of statistics."""
    if isinstance(model, float):
        return F.lit(model)
    return F.arrow_udf(lambda a: pa.array(model.score(np.array(a.to_pylist()).reshape(len(a), -1))), "double")(x)


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Statistics ``x`` and label ``y`` of the documents whose label may be learned: crc32(doc_id) mod 5 is not 0."""
    known = labels.where(F.expr("crc32(cast(doc_id as string)) % 5 <> 0")).select("doc_id", F.col(label).alias("y"))
    return docs.select("doc_id", statistics_column("text").alias("x")).join(known, "doc_id").select("x", "y")


def keep_good_documents(docs: DataFrame, labels: DataFrame, reject_below: float = REJECT_BELOW) -> DataFrame:
    """The documents whose quality score is ``reject_below`` or more, unchanged."""
    model = fit_quality_model(labelled_statistics(docs, labels))
    return docs.where(quality_score(statistics_column("text"), model) >= reject_below)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a null or empty text is scored by its statistics, which are all 0.

    ``held_out`` marks the fifth of all documents whose labels were not used (a null id counts as not held out).
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_quality_model(labelled_statistics(docs, labels))
    held_out = F.coalesce(F.expr("crc32(cast(doc_id as string)) % 5 = 0"), F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"),
                       quality_score(statistics_column("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= REJECT_BELOW).cast("int"))
