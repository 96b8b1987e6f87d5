"""Near-duplicate documents by Jaccard similarity of word shingles, found with parity sketches.

Every shingle of a document is hashed into one of ``p`` words of a sketch and XORed into it.  A shingle found in only
one of two documents changes one word, so the number of differing words never exceeds the symmetric difference of the
two sets.  Linked documents differ in few shingles for their size; hence, by the pigeonhole principle, they agree in
whole words of their sketches, and documents that share a word are the candidates.  ``p`` depends on the size band of
a document; a document near the edge of a band also gets the sketch of the band below.

Most links are found cheaply: in a group that shares a sketch word, each document is compared with the first one and
with its neighbour by size, first inside a slice of the input, then between slices.  Groups whose members are not yet
all connected are then searched completely, large ones in blocks, every two of which meet in a task of their own.  There every document carries one parity bit for each of SIGNATURE_BITS
parts of its shingles; two sets differ in at least as many shingles as bits, so most pairs are ruled out for certain
without their texts.  What remains forms clusters, whose texts meet in blocks as well.  Every candidate is checked
exactly on whole shingle sets before it counts as a link, and a pair is left out only when other links connect it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dedup import connected_components
from ..session import free_shuffles, materialize
from ..sources.tables import read_table
from .textarrays import Texts, find_words, hash_windows, hash_words, mix

UNIT_BYTES = 8 << 20  # text whose documents are compared with each other before the shuffle
SMALL_BANDS = 5  # documents below 2**SMALL_BANDS shingles are keyed by pairs of sketch words
EXPECTED_WORDS = 15  # sketch words that a pair just at the threshold shares on average
BROADCAST_ROWS = 1_000_000
MEMBERS_PER_TASK_GROUP = 256
BLOCK_SIGNATURES, BLOCK_TEXTS = 8_192, 1_024  # documents of one group that a task compares with as many others
SIGNATURE_BITS = 1024
_LOW = np.uint64((1 << 48) - 1)
_ROWS = "kind int, key long, doc long, other long, n int, bits binary"


def sketch_words(band: int, threshold: float) -> int:
    """Words in the sketch of documents with 2**band to 2**(band+1)-1 shingles.

    With more words than differing shingles some word must agree.  For large documents fewer words do: their
    differences fall on the same words by chance, and EXPECTED_WORDS agreeing words are still to be expected.
    """
    smaller = 2 ** (band + 1) - 1
    differ = int(smaller * (1 / threshold - 1) + 1e-9)  # most shingles in one set only, the larger set being smaller/threshold
    if band < SMALL_BANDS:
        return differ + 3
    words = 8
    while words < differ + 13 and words * math.exp(-differ / words) < EXPECTED_WORDS:
        words += max(1, words // 50)
    return words


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (48 bits) of every text, one text after the other, and where each set starts."""
    words = find_words(texts)
    if not len(words.starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    hashes, at = hash_windows(hash_words(texts, words), words, size)
    keys = (hashes & _LOW) | (words.text[at].astype(np.uint64) << np.uint64(48))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & _LOW, bounds


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of SIGNATURE_BITS bits for every set: the parity of its shingles in each part."""
    width = SIGNATURE_BITS // 64
    part = mix(sets, 7) % np.uint64(SIGNATURE_BITS)
    out = np.zeros((len(bounds) - 1) * width, np.uint64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    np.bitwise_xor.at(out, row * width + (part >> np.uint64(6)).astype(np.int64), np.uint64(1) << (part & np.uint64(63)))
    return out.reshape(-1, width)


def _linked(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared >= threshold * (len(both) - shared) - 1e-9


def _sketch_keys(sets: np.ndarray, bounds: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(key, text index) for every sketch word, or pair of words for small sets, of every text."""
    n = np.diff(bounds)
    text = np.repeat(np.arange(len(n)), n)
    own = np.floor(np.log2(np.maximum(n, 1))).astype(int)
    below = np.floor(np.log2(np.maximum(np.ceil(n * threshold - 1e-9), 1))).astype(int)
    keys, docs = [], []
    for band in range(int(own.max(initial=0)) + 1):
        member = (n > 0) & ((own == band) | (below == band))
        if not member.any():
            continue
        words, index = sketch_words(band, threshold), np.cumsum(member) - 1
        mine = member[text]
        rows, chosen = index[text[mine]], sets[mine]
        who = np.flatnonzero(member)
        for seed in (1, 2) if band < SMALL_BANDS else (1,):
            mixed = mix(chosen, seed)
            word = ((mixed >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)
            sketch = np.zeros(len(who) * words, np.uint64)
            np.bitwise_xor.at(sketch, rows * words + word.astype(np.int64), mix(chosen, seed + 10))
            sketch = sketch.reshape(len(who), words)
            place = np.arange(words, dtype=np.uint64) + np.uint64(band * 1_000_003 + seed * 500_009)
            values = np.where(sketch != 0, mix(sketch + place[None, :]), np.uint64(0))
            if band < SMALL_BANDS:
                i, j = np.triu_indices(words, 1)
                some = (values[:, i] != 0) | (values[:, j] != 0)
                values = mix(values[:, i] * np.uint64(3) + values[:, j] + (i * 64 + j).astype(np.uint64)[None, :])
                values[~some] = 0
            r, c = np.nonzero(values)
            keys.append(values[r, c])
            docs.append(who[r])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(docs)


def _inside_unit(texts: Texts, ids: np.ndarray, known: np.ndarray, size: int, threshold: float):
    """Set sizes, signatures, links found inside this unit, and the (key, text) rows of all its different sets."""
    sets, bounds = shingle_sets(texts, size)
    n = np.diff(bounds)
    keys, docs = _sketch_keys(sets, bounds, threshold)
    seen: dict[bytes, int] = {}
    first = np.array([seen.setdefault(sets[a:b].tobytes(), k) if ok else k for k, (a, b, ok) in enumerate(
        zip(bounds[:-1].tolist(), bounds[1:].tolist(), (known & (n > 0)).tolist(), strict=True))], np.int64)
    copies = np.flatnonzero(first != np.arange(len(n)))
    usable = known[docs] & (first[docs] == docs)  # equal sets have the same partners, so one of them stands for all
    keys, docs = keys[usable], docs[usable]
    order = np.lexsort((docs, n[docs], keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    hub = docs[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    again = np.flatnonzero(~new)
    pairs = np.unique(np.concatenate([hub[again], docs[again - 1]]) << 32 | np.concatenate([docs[again], docs[again]]))
    a, b = pairs >> 32, pairs & 0xFFFFFFFF
    fits = (a != b) & (np.minimum(n[a], n[b]) >= threshold * np.maximum(n[a], n[b]) - 1e-9)
    group, links = list(range(len(n))), [(ids[first[k]], ids[k]) for k in copies]

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for x, y in zip(a[fits].tolist(), b[fits].tolist(), strict=True):
        if (p := root(x)) != (q := root(y)) and _linked(
                sets[bounds[x]:bounds[x + 1]], sets[bounds[y]:bounds[y + 1]], threshold):
            group[q] = p
            links.append((ids[x], ids[y]))
    return n, signatures(sets, bounds), links, keys, docs


def _first_pass(size: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            all_ids, all_known = column.fill_null(0).to_numpy(zero_copy_only=False), np.asarray(column.is_valid())
            for first, texts in Texts.of(batch.column(1)).slices(UNIT_BYTES):
                ids, known = all_ids[first:first + len(texts)], all_known[first:first + len(texts)]
                n, bits, links, keys, docs = _inside_unit(texts, ids, known, size, threshold)
                spread = mix(ids.astype(np.uint64), 5).astype(np.int64)
                yield _rows(2, spread, pa.array(ids, mask=~known), n, bits=pa.array([b.tobytes() for b in bits], pa.binary()))
                if links:
                    x, y = np.array(links, np.int64).T
                    yield _rows(1, x, x, np.zeros(len(x), int), y)
                yield _rows(0, keys.astype(np.int64), ids[docs], n[docs])

    return run


def _rows(kind: int, key, doc, n, other=None, bits=None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(key), kind, np.int32)), pa.array(key), doc if isinstance(doc, pa.Array) else pa.array(doc),
         pa.nulls(len(key), pa.int64()) if other is None else pa.array(other), pa.array(n.astype(np.int32)),
         pa.nulls(len(key), pa.binary()) if bits is None else bits],
        ["kind", "key", "doc", "other", "n", "bits"])


def _check_pairs(size: int, threshold: float):
    """Compare each hub with the members that follow it; rows come sorted by hub group, the hub itself first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hub_set = None, None
        for batch in batches:
            hubs, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found = []
            for first, texts in Texts.of(batch.column(2)).slices():
                sets, bounds = shingle_sets(texts, size)
                for k in range(len(texts)):
                    own = sets[bounds[k]:bounds[k + 1]]
                    hub, doc = hubs[first + k], ids[first + k]
                    if hub == doc:
                        current, hub_set = hub, own.copy()
                    elif hub == current and len(own) and _linked(hub_set, own, threshold):
                        found.append((hub, doc))
            x, y = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["doc", "other"])

    return run


def _with_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows with the text of the document ``doc`` of each; where the rows are few, no text is shuffled."""
    rows = materialize(rows)
    return docs.join(F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows, "doc")


def _verified(pairs: DataFrame, docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """The pairs (hub, doc) whose documents are linked; the texts of few documents move, those of popular hubs in parts."""
    parts = pairs.groupBy("hub").agg((F.count("*") / MEMBERS_PER_TASK_GROUP).cast("int").alias("parts"))
    members = pairs.join(parts, "hub").select("hub", F.expr("pmod(hash(doc), parts + 1)").alias("part"), "doc")
    needed = members.unionByName(members.select("hub", "part", F.col("hub").alias("doc")).distinct())
    rows = _with_texts(needed, docs).withColumn("member", F.col("hub") != F.col("doc"))
    return (rows.repartition("hub", "part").sortWithinPartitions("hub", "part", "member").select("hub", "doc", "text")
            .mapInArrow(_check_pairs(size, threshold), "doc long, other long"))


def _in_blocks(rows: DataFrame, group: str, block: int) -> DataFrame:
    """Deal the documents of large groups into blocks, and bring every two blocks together under a ``group`` of their own.

    ``rows`` hold the size of their group in ``members``.  The column ``side`` tells the two blocks apart.
    """
    blocks = f"cast(ceil(members / {block}) as int)"
    return rows.withColumn("side", F.expr(f"pmod(hash(doc), {blocks})")) \
        .withColumn("other_side", F.explode(F.expr(f"sequence(0, {blocks} - 1)"))) \
        .withColumn(group, F.when(F.col("members") <= block, F.col(group)).otherwise(
            F.xxhash64(group, F.least("side", "other_side"), F.greatest("side", "other_side")))) \
        .drop("other_side", "members")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, which come together, as one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]).tolist()
        for start, end in zip(starts, [*starts[1:], len(key)], strict=True):
            if held and held[0].column(0)[0].as_py() != key[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _sides(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The side of every document, and the side that it is compared with: the other one if there are two."""
    return side, side.min() + side.max() - side


def _possible_pairs(threshold: float):
    """Links that connect all documents of a group which may be similar though they have different labels.

    Rows are (key, doc, label, n, bits, side), sorted by key and n.
    """
    share = (1 - threshold) / (1 + threshold)  # of both sizes together, the most that linked sets differ in

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        for rows in _groups(batches):
            doc, label, n = (rows.column(k).to_numpy() for k in (1, 2, 3))
            bits = np.frombuffer(b"".join(rows.column(4).to_pylist()), np.uint64).reshape(len(doc), -1)
            side, partner = _sides(rows.column(5).to_numpy())
            ends = np.searchsorted(n, n / threshold + 1e-6, "right")
            cluster = np.arange(len(doc))
            for i in range(len(doc) - 1):
                after = slice(i + 1, ends[i])
                j = i + 1 + np.flatnonzero(
                    (label[after] != label[i]) & (cluster[after] != cluster[i]) & (partner[after] == side[i]))
                if len(j):
                    differ = np.bitwise_count(bits[j] ^ bits[i]).sum(axis=1, dtype=np.int64)
                    j = j[differ <= share * (n[j] + n[i]) + 1e-6]
                if len(j):
                    joined, at = np.unique(cluster[j], return_index=True)
                    found.update((int(doc[i]), int(doc[k])) for k in j[at])
                    cluster[np.isin(cluster, joined)] = cluster[i]
        x, y = np.array(sorted(found), np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["doc", "other"])

    return run


def _link_clusters(size: int, threshold: float):
    """Compare all documents of a cluster that no link connects yet; rows are (cluster, doc, label, side, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            doc, label, sets = rows.column(1).to_numpy(), rows.column(2).to_numpy().copy(), []
            side, partner = _sides(rows.column(3).to_numpy())
            for chunk in rows.column(4).chunks:
                for _, texts in Texts.of(chunk).slices():
                    own, bounds = shingle_sets(texts, size)
                    sets += [own[a:b].copy() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            n, found = np.array([len(s) for s in sets]), []
            for i in range(len(doc) - 1):
                fits = np.minimum(n[i + 1:], n[i]) >= threshold * np.maximum(n[i + 1:], n[i]) - 1e-9
                fits &= (label[i + 1:] != label[i]) & (partner[i + 1:] == side[i])
                for j in (i + 1 + np.flatnonzero(fits)).tolist():
                    if label[i] != label[j] and n[i] and _linked(sets[i], sets[j], threshold):
                        found.append((doc[i], doc[j]))
                        label[label == label[j]] = label[i]
            x, y = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["doc", "other"])

    return run


def _components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.select(F.explode(F.array("doc", "other")).alias("doc"), F.col("doc").alias("link")), "doc", "link")


def _remaining_links(found: DataFrame, groups: DataFrame, docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links between documents that share a sketch word but are in different ``groups`` so far."""
    members = found.where("kind = 0").select("key", F.explode(F.array("doc", "hub_doc")).alias("doc")).distinct()
    members = members.join(groups, "doc", "left").withColumn("label", F.coalesce("label", "doc"))
    open_keys = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("members"))
    members = _in_blocks(members.join(open_keys.where("low < high").select("key", "members"), "key"), "key", BLOCK_SIGNATURES)
    rows = members.join(found.where("kind = 2").select("doc", "n", "bits"), "doc").select("key", "doc", "label", "n", "bits", "side")
    possible = materialize(rows.repartition("key").sortWithinPartitions("key", "n")
                           .mapInArrow(_possible_pairs(threshold), "doc long, other long").distinct())
    clusters = _components(possible).withColumnRenamed("label", "cluster")
    clusters = clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("members")), "cluster").join(groups, "doc", "left") \
        .select("cluster", "doc", F.coalesce("label", "doc").alias("label"), "members")
    return _with_texts(_in_blocks(clusters, "cluster", BLOCK_TEXTS), docs).select("cluster", "doc", "label", "side", "text") \
        .repartition("cluster").sortWithinPartitions("cluster", "doc").mapInArrow(_link_clusters(size, threshold), "doc long, other long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5,
                    threshold: float = 0.75) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: ``id_column``, ``n_shingles`` (size of the set) and ``component_id``, the smallest
    id reachable by links.  Upper and lower case A-Z count as equal.  A text of fewer words than ``shingle`` is one
    shingle; a null text or one without words has none and is linked with nothing.  Rows that repeat an id are one
    document with several texts.  A null id gets its size, no component, and no links.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    by_word = Window.partitionBy("key").orderBy("n", "doc")
    rows = docs.mapInArrow(_first_pass(shingle, threshold), _ROWS)
    found = rows.select("kind", "key", "doc", "other", "n", "bits", *[
        F.when(F.col("kind") == 0, f(c).over(by_word)).alias(f"{name}_{c}")
        for name, f in (("hub", F.first), ("near", F.lag)) for c in ("doc", "n")])
    found = materialize(found.where("kind > 0 or hub_doc <> doc"))
    tried = found.where("kind = 0").select(F.explode(F.array(*[
        F.struct(F.least("doc", f"{k}_doc").alias("hub"), F.greatest("doc", f"{k}_doc").alias("doc"),
                 (F.least("n", f"{k}_n") >= threshold * F.greatest("n", f"{k}_n") - 1e-9).alias("fits"))
        for k in ("hub", "near")])).alias("p")).select("p.*").where("fits and hub <> doc").select("hub", "doc").distinct()
    links = materialize(found.where("kind = 1").select("doc", "other").unionByName(
        _verified(materialize(tried), docs, shingle, threshold)))
    free_shuffles(docs.sparkSession)
    groups = _components(links)
    more = materialize(_remaining_links(found, groups, docs, shingle, threshold))
    if not more.isEmpty():
        groups = _components(groups.select("doc", F.col("label").alias("other")).unionByName(more))
    sizes = found.where("kind = 2").select("doc", F.col("n").cast("long").alias("n_shingles"))
    return sizes.join(groups, "doc", "left").select(
        F.col("doc").alias(id_column), "n_shingles", F.coalesce("label", "doc").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group; rows with a null id all stay."""
    groups = near_duplicates(docs, id_column, text_column)
    rest = groups.where(F.col("component_id") != F.col(id_column)).select(id_column).distinct()
    return docs.alias("all").join(rest.alias("rest"), F.col(f"all.{id_column}") == F.col(f"rest.{id_column}"), "left_anti")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
