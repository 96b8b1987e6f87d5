"""Find benchmark items inside documents, also when a few characters were changed.

An item of ``n`` characters may differ in ``n * error_rate`` of them.  It is split into one piece more than that, so at
least one piece of any such copy is unchanged.  One automaton finds the exact pieces of all items in one pass over a
text; the text around a hit is then compared with the whole item by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

ERROR_RATE = 0.05
MIN_CHARS = 20
ITEM_CHARS_PER_PASS = 20_000_000
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
LEAKS = "array<struct<item_id: bigint, distance: int, passage: string>>"
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("passage", pa.string())]))


def plain(text: str | None) -> str:
    """Lower-case text without ASCII punctuation, one space between words."""
    return " ".join((text or "").lower().encode().translate(_PLAIN).decode().split())


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between ``pattern`` and any part of ``text``, and where the first such part ends."""
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best, at = score, 0
    for j, c in enumerate(text, 1):
        match = places.get(c, 0)
        keep = match | down
        diagonal = (((match & up) + up) ^ up) | match
        right, left = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right & last) - bool(left & last)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(keep | right) & full, right & keep
        if score < best:
            best, at = score, j
    return best, at


class Benchmark:
    """All pieces of some items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        self.items = [(item, text, int(len(text) * error_rate)) for item, text in
                      ((item, plain(text)) for item, text in items) if len(text) >= min_chars]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[a:b], []).append((i, b))
        self.automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def leaks(self, text: str | None) -> list[dict]:
        """Every item found in a text, once, by its first part within the error budget."""
        if not self.items:
            return []
        text, found, tried = plain(text), {}, set()
        for end, where in self.automaton.iter(text):
            for i, piece_end in where:
                item, wanted, errors = self.items[i]
                start = end + 1 - piece_end  # where the item begins if nothing before the piece was added or left out
                if i in found or (i, start) in tried:
                    continue
                tried.add((i, start))
                low = max(0, start - errors)
                window = text[low:start + len(wanted) + errors]
                if (exact := window.find(wanted)) >= 0:
                    distance, stop = 0, exact + len(wanted)
                else:
                    distance, stop = best_match(wanted, window)
                if distance <= errors:
                    found[i] = {"item_id": item, "distance": distance,
                                "passage": window[max(0, stop - len(wanted)):stop]}
        return [found[i] for i in sorted(found)]


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of bounded size, so a large benchmark takes more passes instead of more memory."""
    items, chars = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        items.append((row.item_id, row.text))
        chars += len(row.text)
        if chars >= ITEM_CHARS_PER_PASS:
            yield items
            items, chars = [], 0
    if items:
        yield items


def _search(items: list[tuple[int, str]], error_rate: float, min_chars: int) -> Callable[[pa.Array], pa.Array]:
    ready: list[Benchmark] = []  # built once in each task

    def run(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Benchmark(items, error_rate, min_chars))
        return pa.array([ready[0].leaks(t.as_py()) for t in texts], _LEAKS)

    return run


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", error_rate: float = ERROR_RATE,
               min_chars: int = MIN_CHARS, column: str = "leaks") -> DataFrame:
    """Add an array of the benchmark items found in each text: item_id, edit distance and the passage.

    Case, ASCII punctuation and white space do not count.  Items of fewer than ``min_chars`` characters identify no
    passage and are ignored, as are null items and ids.  Null and empty texts have no leaks.  Repeated items are found
    once each.
    """
    found = F.array().cast(LEAKS)
    for items in _passes(benchmark):
        found = F.concat(found, F.arrow_udf(_search(items, error_rate, min_chars), LEAKS)(text_column))
    return docs.withColumn(column, found)


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    return with_leaks(docs, benchmark, column="_leaks").where(F.size("_leaks") == 0).drop("_leaks")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it; clean documents have none."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", F.inline("leaks"))
