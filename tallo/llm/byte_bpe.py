"""Byte-level BPE token ids of documents by a public vocabulary, and texts from token ids.

A text is split by the vocabulary's pattern, and each piece is encoded on its own; pieces repeat so often that a task
encodes most of them once.  Long texts are cut into overlapping chunks that different tasks split.  A chunk starts in
the middle of the text, so its first pieces may be wrong, but splitting forgets its past at every boundary: as soon as
both neighbours have a boundary at the same place inside their overlap, they agree from there on.  Chunks are stitched
at the first boundary after the nominal cut.  Where neighbours do not agree, the text is encoded whole.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
PIECES_REMEMBERED = 400_000
_CHUNK = pa.struct([("at", pa.int64()), ("until", pa.int64()), ("chunk", pa.string())])


class Vocabulary(dict):
    """Token ids of pieces of text, remembered as bytes of 32-bit numbers; made from the content of a rank file."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.split = regex.compile(pattern)
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=tokens, special_tokens={})
        self.bytes_of = {rank: token for token, rank in tokens.items()}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES_REMEMBERED:
            self.clear()
        ids = self[piece] = np.array(self.encoding.encode_ordinary(piece), np.int32).tobytes()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return self.ids(self.split.findall(text or ""))

    def ids(self, pieces: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)


_loaded: dict[bytes, Vocabulary] = {}  # one for each rank file, shared by the tasks of a Python worker


def _vocabulary(ranks: bytes) -> Vocabulary:
    if ranks not in _loaded:
        _loaded[ranks] = Vocabulary(ranks)
    return _loaded[ranks]


def read_ranks(path: str) -> bytes:
    """The content of a rank file, read once where the job is planned and sent to its tasks (below a megabyte)."""
    with open(path, "rb") as file:
        return file.read()


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(arrays) if arrays else [], kind))


def _encode_texts(ranks: bytes) -> Callable[[pa.Array], pa.Array]:
    def run(texts: pa.Array) -> pa.Array:
        encode = _vocabulary(ranks).encode
        return _lists([encode(t.as_py()) for t in texts], pa.int32())

    return run


def _cut(size: int, overlap: int) -> Callable[[pa.Array], pa.Array]:
    """Chunks of a text: the characters from one cut to the next, with ``overlap`` more on both sides."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[{"at": at, "until": min(at + size, len(t)), "chunk": t[max(0, at - overlap):at + size + overlap]}
                          for at in range(0, len(t), size)] for t in texts.to_pylist()], pa.list_(_CHUNK))

    return run


def _encode_chunks(ranks: bytes, overlap: int) -> Callable[[pa.Array], pa.Array]:
    """For each chunk, the pieces from its first boundary at or after one cut to the first after the next cut."""
    out = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(chunks: pa.Array) -> pa.Array:
        vocabulary, rows = _vocabulary(ranks), []
        for row in chunks.to_pylist():
            at, until, text = row["at"], row["until"], row["chunk"]
            offset = max(0, at - overlap)
            pieces = vocabulary.split.findall(text)
            ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))) + offset
            starts = np.concatenate([[offset], ends])
            first, last = np.searchsorted(starts, [at, until])
            ids = vocabulary.ids(pieces[first:last])
            edge = last >= len(starts) - 1 and until < offset + len(text)  # the last piece may go on after the chunk
            rows.append({"start": int(starts[min(first, len(ends))]), "stop": -1 if edge else int(starts[last]), "ids": ids})
        return pa.array(rows, out)

    return run


def encode(docs: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "ids",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add the token ids of each text as an array of int.  Null and empty texts have no tokens; all rows stay.

    A column that is named ``ids_column`` already is replaced.
    """
    ranks, docs = read_ranks(ranks_path), docs.drop(ids_column)
    whole = F.arrow_udf(_encode_texts(ranks), "array<int>")
    is_long = F.coalesce(F.length(text_column) > chunk_chars, F.lit(False))
    short = docs.where(~is_long).withColumn(ids_column, whole(text_column))
    cut = F.arrow_udf(_cut(chunk_chars, overlap_chars), "array<struct<at: bigint, until: bigint, chunk: string>>")
    pieces = F.arrow_udf(_encode_chunks(ranks, overlap_chars), "struct<start: bigint, stop: bigint, ids: array<int>>")
    rows = docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    chunks = rows.select("row", "doc", F.explode(cut(F.col("doc")[text_column])).alias("c")) \
        .select("row", F.when(F.col("c.at") == 0, F.col("doc")).alias("doc"), "c").repartition("row", "c.at")
    joined = chunks.select("row", "doc", F.col("c.at").alias("at"), pieces("c").alias("p")).groupBy("row").agg(
        F.first("doc", ignorenulls=True).alias("doc"), F.sort_array(F.collect_list(F.struct("at", "p"))).alias("all"))
    agree = F.expr("forall(sequence(1, size(all) - 1), i -> all[i].p.start = all[i - 1].p.stop)")
    stitched = joined.select("doc", F.when((F.size("all") == 1) | agree, F.flatten("all.p.ids")).alias("ids"))
    done = stitched.where("ids is not null").select("doc.*", F.col("ids").alias(ids_column))
    again = stitched.where("ids is null").select("doc.*").withColumn(ids_column, whole(text_column))
    return short.unionByName(done).unionByName(again)


def decoded(ids: str, ranks_path: str):
    """A column with the bytes of an array of token ids; a null array gives null."""
    ranks = read_ranks(ranks_path)

    def run(rows: pa.Array) -> pa.Array:
        bytes_of = _vocabulary(ranks).bytes_of.__getitem__
        return pa.array([None if r is None else b"".join(map(bytes_of, r)) for r in (row.as_py() for row in rows)],
                        pa.binary())

    return F.arrow_udf(run, "binary")(ids)
