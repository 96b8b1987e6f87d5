"""Remove passages that an earlier document holds already, byte for byte, with suffix arrays.

A byte goes if it lies in a string of WIDTH bytes that also starts in a document with a smaller id.

1. Every string of WIDTH bytes contains an anchor: the run of ANCHOR bytes with the smallest hash in it.  Equal strings
   have equal anchors, so only text around anchors that several documents hold can repeat.  Of equal stretches around
   an anchor only that of the smallest document moves on, and only if other documents go on differently there.
2. Text around the same anchor meets in one shard.  A shard sorts all its suffixes (Larsson-Sadakane refinement), takes
   the common prefixes of neighbours (Kasai) and so finds all equal strings and the smallest document of each.
3. Anchors that very many documents hold are dealt over several shards.  Each shard passes on one document for each of
   its different strings, as sorted runs, and the runs of different shards are merged by binary search.

No step holds more than one shard, one slice of texts or one text in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .textarrays import SLICE_BYTES, Texts, cut_bytes, hashes_at, mix, rolling_hashes, running_sums

WIDTH = 50
ANCHOR = 16
SHARD_BYTES = 2 << 20
SHARD_ROWS = 2_000  # stretches of one anchor that may meet in a shard
SAMPLE = 4_000  # documents read to learn which anchors are common; this decides where text is compared, never whether
COMMON_SHARE = 0.02
_NO_ID = 2**63 - 1
_END = 255  # never a byte of UTF-8 text


# ---------------------------------------------------------------- anchors


def _pieces(texts: Texts, width: int) -> Iterator[tuple[int, int, Texts]]:
    """Slices of texts with the index of their first text; a long text comes in overlapping pieces with their offset."""
    for first, part in texts.slices():
        if len(part) > 1 or len(part.data) <= 2 * SLICE_BYTES:
            yield first, 0, part
            continue
        for offset in range(0, len(part.data) - width + 1, SLICE_BYTES):
            data = part.data[offset:offset + SLICE_BYTES + width - 1]
            yield first, offset, Texts(data, np.array([0]), np.array([len(data)]))


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` consecutive values."""
    have = 1
    while have < span:
        step = min(have, span - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def anchored_runs(texts: Texts, width: int = WIDTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings with one anchor, as stretches of text of ``width`` to twice as many bytes.

    Gives the hashes of anchor (48 bits) and stretch (47 bits, above 16 zeros, which compress well next to those of the
    anchor), the index of the text, and the stretch's start and end.
    """
    nothing = (np.zeros(0, np.int64),) * 5
    if len(texts.data) < width:
        return nothing
    lowest = _lowest(rolling_hashes(texts.data, anchor), width - anchor + 1)
    held = np.flatnonzero(texts.ends - texts.starts >= width)
    if not len(held):
        return nothing
    opens, closes = texts.starts[held], texts.ends[held] - width + 1  # where strings of each text start
    edges = np.zeros(len(lowest) + 1, bool)
    edges[1:-1] = lowest[1:] != lowest[:-1]
    edges[opens] = edges[closes] = True
    edges = np.flatnonzero(edges)
    owner = np.searchsorted(opens, edges, "right") - 1
    run = np.flatnonzero((owner >= 0) & (edges < closes[owner]))
    # Runs of more than ``width`` strings are cut.
    parts = -(-(edges[run + 1] - edges[run]) // width)
    first = np.repeat(run, parts)
    start = edges[first] + width * (np.arange(len(first)) - np.repeat(np.cumsum(parts) - parts, parts))
    end = np.minimum(start + width, edges[first + 1]) - 1 + width
    return ((lowest[start] >> np.uint64(16)).astype(np.int64),
            (_stretch_hashes(texts.data, start, end, width) >> np.uint64(17)).astype(np.int64) << 16, held[owner[first]],
            start, end)


def _stretch_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """Hashes of stretches of at most 2 * width bytes, which their first and last ``width`` bytes determine."""
    sums = running_sums(data)
    return mix(hashes_at(sums, start, width) + mix(hashes_at(sums, end - width, width), 3) + (end - start).astype(np.uint64), 5)


def _list_anchors(width: int, total: int):
    # Shorter hashes move less.  Where different anchors share one, their text is compared in vain, which must stay rare.
    cut = max(0, 48 - 8 * -(-(total.bit_length() + 20) // 8))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for first, _, texts in _pieces(Texts.of(batch.column("text")), width):
                anchor, stretch, text, _, _ = anchored_runs(texts, width)
                yield pa.RecordBatch.from_arrays([pa.array(stretch), pa.array(anchor >> cut), pa.array(docs[first + text])],
                                                 ["stretch", "anchor", "doc"])

    return listed


def _common_anchors(docs: DataFrame, total: int, width: int) -> DataFrame:
    """Anchors that a large share of the documents hold, and over how many shards to deal each: a short list."""
    sample = docs.sample(min(1.0, SAMPLE / max(total, 1)), seed=11)
    seen = sample.mapInArrow(_list_anchors(width, total), "stretch long, anchor long, doc long").groupBy("anchor").agg(
        F.count("*").alias("n"))
    share = F.col("n") / min(SAMPLE, max(total, 1))
    shards = F.ceil(share * total / SHARD_ROWS).cast("int")
    return materialize(seen.where((share >= COMMON_SHARE) & (shards > 1)).select("anchor", shards.alias("shards")))


def _shared_stretches(docs: DataFrame, total: int, width: int) -> DataFrame:
    """For every document its stretches around anchors that another one holds too, in two lists.

    ``shared`` has the hash of each stretch, plus one if a smaller document has the same stretch.  ``dealt`` has
    those that must be compared while other shards compare text around the same anchor too, with their shard.
    """
    common = F.broadcast(_common_anchors(docs, total, width))
    # A common anchor counts as several: one below zero for each of its shards.
    share = F.xxhash64("anchor", F.pmod(F.xxhash64("doc"), F.col("shards")))
    rows = docs.mapInArrow(_list_anchors(width, total), "stretch long, anchor long, doc long").join(common, "anchor", "left") \
        .select("stretch", F.when(F.col("shards").isNull(), F.col("anchor")).otherwise(-1 - F.pmod(share, F.lit(1 << 48)))
                .alias("near"), "doc").repartition("near")
    dealt, late = F.col("near") < 0, F.col("doc") > F.col("holder")
    near = Window.partitionBy("near")
    counted = rows.withColumn("holder", F.min("doc").over(Window.partitionBy("near", "stretch"))).withColumns({
        "n": F.count(F.when(~late, 1)).over(near), "low": F.min("stretch").over(near), "high": F.max("stretch").over(near)})
    more = F.greatest(F.ceil(F.col("n") / SHARD_ROWS), F.lit(1))
    shard = F.when(dealt, F.pmod("near", F.lit(1 << 30))).otherwise(0) + F.pmod(F.xxhash64("doc", F.lit(1)), more)
    several = ~late & (dealt | (more > 1))
    return counted.where(late | dealt | (F.col("low") < F.col("high"))).groupBy("doc").agg(
        F.collect_set(F.col("stretch") + late.cast("int")).alias("shared"),
        F.collect_set(F.when(several, F.struct("stretch", (shard + 1).cast("long").alias("place")))).alias("dealt"))


# ---------------------------------------------------------------- stretches of text around shared anchors

_STRETCH = "anchor long, place long, doc long, mark long, at long, stop long, stretch binary"


def _cut_stretches(width: int):
    """Stretches to compare, with their text, and merged spans of those that are known to repeat, without."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, marks = batch.column("doc").to_numpy(), batch.column("mark").to_numpy()
            shared, dealt = _Lists(batch.column("shared")), _Lists(batch.column("dealt"))
            known, places = np.asarray(shared.values), np.asarray(dealt.values.field("place"))
            dealt.values = dealt.values.field("stretch")
            for first, offset, texts in _pieces(Texts.of(batch.column("text")), width):
                anchor, stretch, text, start, end = anchored_runs(texts, width)
                row = shared.look_up(first, len(texts), text, stretch, lambda v: v & -2)
                found = np.flatnonzero(row >= 0)
                again = known[row[found]] % 2 == 1
                anchor, stretch, text, start, end = (x[found] for x in (anchor, stretch, text, start, end))

                last = np.flatnonzero(again)
                opens = np.flatnonzero(np.append(True, (start[last][1:] > end[last][:-1]) | (text[last][1:] != text[last][:-1]))
                                       [: len(last)])
                who, until = last[opens], last[np.append(opens[1:], len(last))[: len(opens)] - 1]
                base, doc = texts.starts[text[who]] - offset, docs[first + text[who]]
                zeros = np.zeros(len(who), np.int64)
                yield _stretches(doc, zeros, doc, marks[first + text[who]], start[who] - base, end[until] - base,
                                 pa.nulls(len(who), pa.binary()))

                who = np.flatnonzero(~again)
                row = dealt.look_up(first, len(texts), text[who], stretch[who])
                place = np.where(row >= 0, places[row], 0) if len(places) else np.zeros(len(who), np.int64)
                yield _stretches(anchor[who], place, docs[first + text[who]], marks[first + text[who]],
                                 start[who] - texts.starts[text[who]] + offset, np.zeros(len(who), np.int64),
                                 cut_bytes(texts.data, start[who], end[who]).cast(pa.binary()))

    return cut


def _stretches(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      [c.split()[0] for c in _STRETCH.split(", ")])


class _Lists:
    """A column of lists, in which values are found by the row that lists them."""

    def __init__(self, column: pa.ListArray):
        self.values = column.flatten()
        self.bounds = np.append(0, np.cumsum(np.asarray(column.value_lengths().fill_null(0), np.int64)))

    def look_up(self, first: int, count: int, row: np.ndarray, value: np.ndarray, known=lambda v: v) -> np.ndarray:
        """The index of every ``value`` in the list of its row, counted from ``first``, or -1."""
        low, high = self.bounds[first], self.bounds[first + count]
        listed = np.repeat(np.arange(count), np.diff(self.bounds[first:first + count + 1]))
        found = _look_up(listed, known(np.asarray(self.values[low:high])), row, value)
        return np.where(found >= 0, found + low, -1)


def _look_up(listed: np.ndarray, known: np.ndarray, text: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """The index of every (text, stretch) in the list of known ones, or -1."""
    def key(owner, value):
        return mix(value.astype(np.uint64) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    have, want = key(listed, known), key(text, stretch)
    order = np.argsort(have)
    place = np.searchsorted(have, want, sorter=order)
    out = np.full(len(want), -1)
    met = np.flatnonzero(place < len(order))
    met = met[have[order[place[met]]] == want[met]]
    out[met] = order[place[met]]
    return out


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows as tables of about SHARD_BYTES of text that keep the rows of one anchor and place together."""
    held: list[pa.RecordBatch] = []
    weight = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = Texts.of(batch.column("stretch"))
        changed = np.ones(batch.num_rows, bool)
        keys = [batch.column(c).to_numpy() for c in ("anchor", "place")]
        changed[1:] = (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])
        if held:
            changed[0] = any(k[0] != held[-1].column(c)[-1].as_py() for k, c in zip(keys, ("anchor", "place")))
        done, begin = 0, texts.starts[0]
        for cut in np.flatnonzero(changed):
            if weight + texts.starts[cut] - begin >= SHARD_BYTES:
                yield pa.Table.from_batches([*held, batch.slice(done, cut - done)])
                held, weight, done, begin = [], 0, int(cut), texts.starts[cut]
        held.append(batch.slice(done))
        weight += int(texts.ends[-1] - begin)
    if held:
        yield pa.Table.from_batches(held)


# ---------------------------------------------------------------- suffix arrays


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as numbers in the order of the bytes; zeros follow the end."""
    padded, words = np.append(data, np.zeros(72, np.uint8)), np.zeros(len(data) + 64, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k:k + len(words)]
    return words


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in byte order, a shorter one before those that continue it.

    Suffixes are sorted by eight bytes first.  Each round then sorts those that are still tied by the rank of the
    suffix that follows after the bytes compared so far, which doubles that length.
    """
    n = len(data)
    words = _words(data)[:n]
    order = np.argsort(words)
    found = words[order]
    first = np.append(True, found[1:] != found[:-1])[:n]
    rank = np.zeros(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0)) if n else 0
    length = 8
    tied = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(tied):
        suffix = order[tied]
        after = suffix + length
        # Past the end a longer rest wins, so zero bytes at the end and the missing ones stay apart.
        follow = np.where(after < n, rank[np.minimum(after, n - 1)] + length + 1, np.clip(n - suffix, 0, length))
        key = rank[suffix] * (n + length + 2) + follow
        turn = np.argsort(key)
        order[tied], key = suffix[turn], key[turn]
        new = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        length *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For every suffix in ``order``, the bytes it shares with the one before it, up to ``limit``.

    A suffix shares at most one byte less than the suffix that starts one byte earlier in the text.  All suffixes
    whose position has the same remainder are compared together, each from what its forerunner leaves to know.
    """
    n, stride = len(data), 16
    words = _words(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    for remainder in range(min(stride, n)):
        at = np.arange(remainder, n, stride)
        at = at[before[at] >= 0]
        have = np.maximum(shared[at - 1] - 1, 0) if remainder else np.zeros(len(at), np.int64)
        live = np.arange(len(at))
        while len(live):
            a, b = at[live] + have[live], before[at[live]] + have[live]
            differ = words[a] ^ words[b]
            equal = np.full(len(live), 8, np.int64)
            some = np.flatnonzero(differ)
            equal[some] = sum((differ[some] < np.uint64(1 << (8 * k))).astype(np.int64) for k in range(1, 8))
            have[live] += np.minimum(equal, n - np.maximum(a, b))
            live = live[(equal == 8) & (have[live] < limit) & (np.maximum(a, b) + 8 < n)]
        shared[at] = np.minimum(have, limit)
    return shared[order]


# ---------------------------------------------------------------- shards and their merge

_FOUND = "doc long, mark long, start long, stop long, span int, run binary"
_RUN = np.dtype([("key", "<u8"), ("doc", "<i8"), ("mark", "<i8"), ("at", "<i8")])


def _found(doc, mark, start, stop, span=None, run=None) -> pa.RecordBatch:
    n = len(doc)
    return pa.RecordBatch.from_arrays([
        *(pa.array(np.asarray(x, np.int64)) for x in (doc, mark, start, stop)),
        pa.array(np.zeros(n, np.int32) if span is None else np.asarray(span, np.int32)),
        pa.nulls(n, pa.binary()) if run is None else pa.array(run, pa.binary())], [c.split()[0] for c in _FOUND.split(", ")])


def _runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and end of every run of true flags."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _each_member(groups: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry of ``groups`` all members of that group: the index of the entry and the place of the member."""
    entry = np.repeat(np.arange(len(groups)), count[groups])
    begun = np.cumsum(count[groups]) - count[groups]
    return entry, first[groups][entry] + np.arange(len(entry)) - begun[entry]


def _compare_shard(table: pa.Table, width: int, range_bits: int) -> Iterator[pa.RecordBatch]:
    """Spans of the shard's text that a smaller document repeats, and sorted runs for strings other shards may hold."""
    doc, mark, at, place = (np.asarray(table.column(c)) for c in ("doc", "mark", "at", "place"))
    texts = Texts.of(table.column("stretch").combine_chunks())
    size = texts.ends - texts.starts
    # Equal stretches are compared once, as text of their smallest document; in later documents all of it repeats.
    key = _stretch_hashes(texts.data[: texts.ends[-1]], texts.starts, texts.ends, width)
    order = np.lexsort((doc, key))
    first = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(doc))))
    lowest = doc[order[first]]
    late = doc[order] > lowest[group]
    holders = np.bincount(group[~late], minlength=len(first))
    whole = order[late]
    yield _found(doc[whole], mark[whole], at[whole], at[whole] + size[whole])

    lead = order[first]
    ends = np.cumsum(size[lead] + 1)
    begins = ends - size[lead] - 1
    data = np.full(int(ends[-1]), _END, np.uint8)
    owner = np.repeat(np.arange(len(lead)), size[lead] + 1)
    here = np.arange(len(data))
    inside = here < ends[owner] - 1
    data[inside] = texts.data[(here + (texts.starts[lead] - begins)[owner])[inside]]
    suffixes = suffix_array(data)
    same = common_prefixes(data, suffixes, width) >= width
    new = np.flatnonzero(~same)
    smallest = np.empty(len(data), np.int64)
    smallest[suffixes] = np.repeat(np.minimum.reduceat(lowest[owner[suffixes]], new), np.diff(np.append(new, len(data))))
    valid = here + width < ends[owner]
    start, stop = _runs_of(valid & (lowest[owner] > smallest))
    entry, member = _each_member(owner[start], first, holders)
    who, begin = order[member], begins[owner[start]][entry]
    yield _found(doc[who], mark[who], at[who] + start[entry] - begin, at[who] + stop[entry] - begin + width - 1)

    left = np.flatnonzero(valid & (lowest[owner] == smallest) & (place[lead] > 0)[owner])
    if len(left):
        entry, member = _each_member(owner[left], first, holders)
        who = order[member]
        run = np.empty(len(who), _RUN)
        run["key"], run["doc"], run["mark"] = rolling_hashes(data, width)[left][entry], doc[who], mark[who]
        run["at"] = at[who] + (left - begins[owner[left]])[entry]
        run.sort(order="key")
        span = (run["key"] >> np.uint64(64 - range_bits)).astype(np.int64)
        cuts = np.append(np.flatnonzero(np.append(True, span[1:] != span[:-1])), len(run))
        none = np.zeros(len(cuts) - 1, np.int64)
        yield _found(none, none, none, none, span[cuts[:-1]], [run[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])])


def _compare_shards(width: int, range_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch.column("stretch").is_valid())
                done = batch.filter(batch.column("stretch").is_null())
                repeats.append(_found(*(done.column(c) for c in ("doc", "mark", "at", "stop"))))

        repeats: list[pa.RecordBatch] = []
        for table in _shards(compared()):
            yield from repeats
            repeats.clear()
            yield from _compare_shard(table, width, range_bits)
        yield from repeats

    return compare


def _merge_runs(runs: list[np.ndarray], width: int) -> pa.RecordBatch:
    """Strings in sorted runs of different shards that a smaller document of another shard holds."""
    keys, docs = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for run in runs:
        first = np.append(True, run["key"][1:] != run["key"][:-1])
        place = np.searchsorted(keys, run["key"][first])
        met = place < len(keys)
        met[met] = keys[place[met]] == run["key"][first][met]
        docs[place[met]] = np.minimum(docs[place[met]], run["doc"][first][met])
        keys = np.insert(keys, place[~met], run["key"][first][~met])
        docs = np.insert(docs, place[~met], run["doc"][first][~met])
    every = np.concatenate(runs)
    late = every[every["doc"] > docs[np.searchsorted(keys, every["key"])]]
    return _found(late["doc"], late["mark"], late["at"], late["at"] + width)


def _merge_shards(width: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            runs = np.asarray(batch.column("run").is_valid())
            yield batch.filter(pa.array(~runs))
            opened = batch.filter(pa.array(runs))
            for span, run in zip(opened.column("span").to_pylist(), opened.column("run").to_pylist()):
                if span != current and held:
                    yield _merge_runs(held, width)
                    held = []
                current = span
                held.append(np.frombuffer(run, _RUN))
        if held:
            yield _merge_runs(held, width)

    return merge


# ---------------------------------------------------------------- results


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the found spans out of every text."""
    for batch in batches:
        spans = batch.column("spans")
        bounds = np.append(0, np.cumsum(np.asarray(spans.value_lengths().fill_null(0), np.int64)))
        begins, stops = (np.asarray(spans.flatten().field(c)) for c in ("start", "stop"))
        for first, texts in Texts.of(batch.column("text")).slices():
            count, low, high = len(texts), bounds[first], bounds[first + len(texts)]
            base = np.repeat(texts.starts, np.diff(bounds[first:first + count + 1]))
            depth = np.zeros(len(texts.data) + 1, np.int32)
            np.add.at(depth, base + begins[low:high], 1)
            np.add.at(depth, base + stops[low:high], -1)
            gone = np.cumsum(depth[:-1]) > 0
            sums = np.append(0, np.cumsum(gone))
            opened = gone.copy()
            opened[1:] &= ~gone[:-1]
            inner = texts.starts[(texts.ends > texts.starts)]
            opened[inner] = gone[inner]
            opens = np.append(0, np.cumsum(opened))
            removed = sums[texts.ends] - sums[texts.starts]
            offsets = np.append(0, np.cumsum(texts.ends - texts.starts - removed))
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), count, [
                None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(texts.data[~gone]))])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, count), pa.array(texts.ends - texts.starts), pa.array(removed),
                pa.array(opens[texts.ends] - opens[texts.starts]), kept.cast(pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every document without the bytes of strings of ``width`` bytes that a document with a smaller doc_id holds.

    Reads the columns doc_id (long) and text (string) and returns one row per input row: doc_id, n_bytes, n_removed,
    n_spans (removed runs) and kept (the other bytes, binary: a cut can fall inside a character).  Other columns are
    neither read nor returned, whatever their names.  A null text counts as empty.  A row without doc_id comes after
    all others: it loses what they hold and takes nothing from them.  Rows with equal doc_id take nothing from each
    other.  An empty table gives an empty result.
    """
    if width < 2 * ANCHOR:
        raise ValueError(f"width must be at least {2 * ANCHOR}")
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc"),
                       F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("mark", F.crc32("text"))
    total = rows.count()
    # Both joins take the texts by the same columns, so they are shuffled once.
    columns = ["doc_id", "doc", "text", "mark"]
    stretches = rows.join(_shared_stretches(rows, total, width), "doc").select(*columns, "shared", "dealt") \
        .mapInArrow(_cut_stretches(width), _STRETCH)
    range_bits = max(4, (total >> 9).bit_length())
    found = stretches.repartition("anchor", "place").sortWithinPartitions("anchor", "place") \
        .mapInArrow(_compare_shards(width, range_bits), _FOUND)
    spread = F.when(F.col("run").isNull(), F.xxhash64("doc", "start")).otherwise(F.xxhash64("span"))
    merged = found.repartition(spread).sortWithinPartitions("span").mapInArrow(_merge_shards(width), _FOUND)
    spans = merged.groupBy("doc").agg(F.collect_list(F.struct("mark", "start", "stop")).alias("spans"))
    own = F.filter("spans", lambda s: s.mark == F.col("mark"))
    return rows.join(spans, "doc", "left").select(*columns, own.alias("spans")).mapInArrow(
        _strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the digest of what is left of it once repeated passages are gone."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
