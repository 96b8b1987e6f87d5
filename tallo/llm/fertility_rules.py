"""Quality rules on how well a public tokeniser fits a text, next to plain counts of words, symbols and repeats.

Text that a vocabulary was made for has long tokens, few raw bytes and a varied mix of tokens.  Each language has its
own usual values, so the bands are taken from the corpus: a text is rejected when one of its measures lies far outside
the middle half of all texts in its language.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .textarrays import LINE_BREAK, SPACES, Texts, byte_counts, byte_set, find_words, hash_windows, hash_words, per_text, repeated

MIN_WORDS = 50
WORDS_REMEMBERED = 500_000
# Allowed distance of each measure from the middle half, in widths of that half: the narrowest that rejects at most one
# good text in fifty, by texts labelled good or bad.  None of those had raw bytes, so that band only stops extremes.
BAND_WIDTHS = {"chars_per_token": 2.0, "byte_share": 6.0, "token_entropy": 1.5}
MEASURES = tuple(BAND_WIDTHS)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = byte_set("#*$%&|<>")
_STARTS_CHARACTER = ~SPACES & ((np.arange(256) & 0xC0) != 0x80)


def plain_counts(texts: Texts) -> list[np.ndarray]:
    """For each text the numbers named in COUNTS."""
    n, words, lines = len(texts), find_words(texts), find_words(texts, LINE_BREAK)
    full = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_again = repeated(hash_words(texts, lines, lower=False), lines.text)[1] & full
    triples, at = hash_windows(hash_words(texts, words, lower=False), words, 3)
    many = at[repeated(triples, words.text[at])[0]]
    inside = np.zeros(len(words.starts) + 3, bool)
    for k in range(3):
        inside[many + k] = True
    return [words.counts, byte_counts(texts, _STARTS_CHARACTER), byte_counts(texts, _SYMBOLS),
            per_text(line_again, lines.text, n), per_text(inside[:len(words.starts)], words.text, n)]


class WordPieces(dict):
    """Token ids of words as bytes of 32-bit numbers, remembered because most words of a corpus are common."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.IsByte(i) for i in range(self.model.GetPieceSize())])

    def learn(self, words: set[bytes]) -> None:
        if len(self) > WORDS_REMEMBERED:
            self.clear()
        new = [w for w in words if w not in self]
        ids = self.model.encode([w.decode() for w in new], num_threads=1) if new else []
        self.update(zip(new, (np.array(x, np.int32).tobytes() for x in ids), strict=True))

    def measures(self, texts: Texts, chars: np.ndarray) -> np.ndarray:
        """One row for each text: characters per token, share of raw bytes, entropy of tokens against its maximum."""
        words = [texts.data[a:b].tobytes().split() for a, b in zip(texts.starts, texts.ends, strict=True)]
        self.learn(set().union(*words))
        tokens = [b"".join(map(self.__getitem__, w)) for w in words]
        size = np.array([len(t) // 4 for t in tokens])
        ids = np.frombuffer(b"".join(tokens), np.int32).astype(np.int64)
        text, n = np.repeat(np.arange(len(texts)), size), np.maximum(size, 1)
        key = np.sort(text << 32 | ids)
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
        of = key[first] >> 32
        share = np.diff(np.append(first, len(key))) / n[of]
        entropy = per_text(-share * np.log2(share), of, len(texts)) / np.log2(n + 1)
        return np.column_stack([chars / n, per_text(self.is_byte[ids], text, len(texts)) / n, entropy])


def _measure(model: bytes) -> Callable[[pa.Array], pa.Array]:
    ready: list[WordPieces] = []

    def run(column: pa.Array) -> pa.Array:
        pieces = ready[0] if ready else ready.append(WordPieces(model)) or ready[0]
        counts, measures = [], []
        for _, texts in Texts.of(column).slices():
            own = plain_counts(texts)
            counts.append(np.column_stack(own).astype(np.int64))
            measures.append(pieces.measures(texts, own[1]))
        whole, parts = np.concatenate(counts or [np.zeros((0, 5), np.int64)]), np.concatenate(measures or [np.zeros((0, 3))])
        return pa.StructArray.from_arrays([pa.array(c) for c in [*whole.T.copy(), *parts.T.copy()]], [*COUNTS, *MEASURES])

    return run


def judge_fertility(docs: DataFrame, model_path: str, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """One row per document: its id, the counts and measures, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than MIN_WORDS words or when over half of its words are in repeated runs of
    three.  Null and empty texts have no words and fail.  Bands come from the texts that pass; a null language is one
    of its own.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    kinds = ", ".join([f"{c}: bigint" for c in COUNTS] + [f"{m}: double" for m in MEASURES])
    rows = materialize(docs.select("doc_id", F.col(language_column).alias("_lang"),
                                   F.arrow_udf(_measure(model), f"struct<{kinds}>")(text_column).alias("m"))
                       .select("doc_id", "_lang", "m.*")
                       .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words")))
    usual = rows.where("not base_failed").groupBy("_lang").agg(*[
        F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"_{m}") for m in MEASURES]).withColumnRenamed("_lang", "_of")
    inside = [F.expr(f"{m} between _{m}[0] - {width} * greatest(_{m}[1] - _{m}[0], 0.02) "
                     f"and _{m}[1] + {width} * greatest(_{m}[1] - _{m}[0], 0.02)") for m, width in BAND_WIDTHS.items()]
    return rows.join(usual, F.col("_lang").eqNullSafe(F.col("_of")), "left").select(
        "doc_id", *COUNTS, *MEASURES, "base_failed",
        (~F.col("base_failed") & F.coalesce(inside[0] & inside[1] & inside[2], F.lit(True))).alias("kept"))
