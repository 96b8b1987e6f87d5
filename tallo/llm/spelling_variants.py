"""Group spelling variants: words one edit apart, of which one is far more frequent.

Two words that differ by one edit share the first or the last half of the longer one.  Words are therefore grouped by
these halves (the last ones spelled backwards), and each group is one sorted list.  For every word the list after it is
scanned with an edit matrix of three diagonals.  A neighbour in the list keeps the matrix rows of the prefix it shares
with the word before it, and a range of words is skipped once its shared prefix is more than one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5
_FAR = 9
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every maximal run of letters of every text, A-Z in lower case: doc_id, word.  A null text has none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), 0))
                       .alias("word"))


def near_words(words: list[str], shared: int) -> Iterator[tuple[int, int]]:
    """Index pairs of words exactly one edit apart in a sorted list of different words with a common start.

    ``shared`` is the length of that start.  A matrix row holds the distances of the list word's first d letters to the
    first d-1, d and d+1 letters of the word looked up.
    """
    common = [0] + [len(commonprefix(words[i - 1:i + 1])) for i in range(1, len(words))]
    for i, word in enumerate(words):
        rows = {shared: (1, 0, 1)}
        depth, dead = shared, None  # rows are valid up to ``depth``; a prefix of ``dead`` letters is too far away
        for j in range(i + 1, len(words)):
            if dead is not None and common[j] >= dead:
                continue
            other, dead = words[j], None
            depth = min(depth, common[j])
            low, mid, high = rows[depth]
            while depth < len(other):
                letter = other[depth]
                depth += 1
                low = min(low + (word[depth - 2:depth - 1] != letter), mid + 1)
                mid, before = min(mid + (word[depth - 1:depth] != letter), low + 1, high + 1), high
                high = min(before + (word[depth:depth + 1] != letter), mid + 1)
                rows[depth] = low, mid, high
                if min(low, mid, high) > 1:
                    dead = depth
                    break
            if dead is None and abs(len(word) - len(other)) <= 1 and rows[len(other)][len(word) - len(other) + 1] == 1:
                yield i, j


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair in sorted groups of (longest, backwards, half)."""
    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("longest", "backwards", "half", "spelled", "n")))

    out = []
    for (longest, backwards, half), group in groupby(rows(), lambda r: r[:3]):
        members = sorted((r[3], r[4]) for r in group)
        for i, j in near_words([w for w, _ in members], len(half)):
            (a, n), (b, m) = members[i], members[j]
            # Shorter pairs belong to another group; pairs that share both halves are taken from the first one.
            if max(len(a), len(b)) < longest or (backwards and a[::-1][:len(half)] == b[::-1][:len(half)]):
                continue
            if backwards:
                a, b = a[::-1], b[::-1]
            out += [(a, b, m), (b, a, n)]
        if len(out) > 4096:
            yield _pairs(out)
            out = []
    yield _pairs(out)


def _pairs(rows: list[tuple]) -> pa.RecordBatch:
    word, near, n = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(n, pa.int64())],
                                      ["word", "near", "near_n"])


def _follow(forms: DataFrame) -> DataFrame:
    """Add ``root``: where the forms of a word lead.  Each round doubles the steps taken."""
    state = materialize(forms.withColumn("root", F.coalesce("form", "word")))
    while True:
        ahead = state.where("form is not null").select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = state.join(ahead, "root", "left")
        if moved.where("_next is not null").isEmpty():
            return state
        state = materialize(moved.withColumn("root", F.coalesce("_next", "root")).select(*state.columns))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Every frequent word with the far more frequent word that it is probably a variant of.

    ``words`` has one row per occurrence, in the column word; null words and other columns are ignored.  Words with at
    least ``min_length`` (2 or more) code points and ``min_count`` occurrences count.  Returns word; form: its most
    frequent near word (one code point inserted, deleted or replaced; ties: the smallest), if that is ``ratio`` times as
    frequent; root: the end of the chain of forms; n; n_near: its near words; form_n.  An empty table gives no rows.
    """
    counts = materialize(words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= min_count))
    size = F.char_length("word")
    spelled = counts.select("n", F.explode(F.array(size, size + 1)).alias("longest"), F.col("word").alias("forwards")) \
        .select("n", "longest", F.explode(F.array(
            F.struct(F.lit(False).alias("backwards"), F.col("forwards").alias("spelled")),
            F.struct(F.lit(True).alias("backwards"), F.reverse("forwards").alias("spelled")))).alias("s")) \
        .select("n", "longest", "s.*").withColumn("half", F.expr("left(spelled, int(longest / 2))"))
    keys = ["longest", "backwards", "half"]
    near = spelled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_near_pairs, "word string, near string, near_n long") \
        .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = counts.join(near, "word", "left").withColumn("form_n", -F.col("best.col1"))
    enough = F.col("form_n") >= ratio * F.col("n")
    forms = found.select("word", F.when(enough, F.col("best.near")).alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, F.col("form_n")).alias("form_n"))
    return _follow(forms).select("word", "form", "root", "n", "n_near", "form_n")
