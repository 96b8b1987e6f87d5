"""Write pages as WARC archives of gzip members, and read such archives in parallel from any byte range.

An archive is a row of gzip members, one for each record.  The reader lets Spark split files anywhere: each task looks
for the first bytes of a gzip member in its range and owns the records that start there, up to their end in the next
range.  Compressed data can hold those bytes by chance, so a candidate counts only if it unpacks to the end and starts
with a WARC header; otherwise it belongs to the record before it.  Parts of a record that fell into two ranges in this
way are put together afterwards.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, new_work_dir
from ..sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
MIN_REVISIT_BYTES = 100
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_FIELDS = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member.  A revisit holds the HTTP header only and names the record it repeats."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    address = " ".join((url or "").split())
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {address}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> dict | None:
    """The record in some unpacked bytes; None if there is none."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/"):
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    number = {k: int(v) if (v := fields.get(k, "").removeprefix("<urn:page:").removesuffix(">")).lstrip("-").isdigit() else None
              for k in ("warc-record-id", "warc-refers-to")}
    revisit = fields.get("warc-type") == "revisit"
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return {"page_id": number["warc-record-id"], "record_type": fields.get("warc-type"), "refers_to": number["warc-refers-to"],
            "payload_bytes": sizes[0] if revisit and sizes else len(payload), "payload": None if revisit else payload,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") if revisit
            else hashlib.sha256(payload).hexdigest()}


def _unpack(member: bytes) -> bytes | None:
    """The WARC record in a gzip member; None if these bytes are not a complete one."""
    try:
        unpacker = zlib.decompressobj(31)
        data = unpacker.decompress(member)
        return data if unpacker.eof and data.startswith(b"WARC/") else None
    except zlib.error:
        return None


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url``, ``html`` as WARC files below ``path``; a null html has an empty payload.

    Of equal payloads from MIN_REVISIT_BYTES on, the one with the smallest page_id is stored and the others refer to it.
    Spark's text writer ends every row with a fixed byte.  A gzip member ends with the top byte of its length, which
    is 0 below 16 MB, so that byte is left to the writer; an empty member follows a longer record.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).cast("binary").alias("body"))
    digests = pages.where(f"length(body) >= {MIN_REVISIT_BYTES}").groupBy(F.sha2("body", 256).alias("digest")) \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = pages.withColumn("digest", F.sha2("body", 256)).join(digests, "digest", "left") \
        .withColumn("refers_to", F.when(F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull()), F.col("first")))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                member = make_record(*row)
                out.append((member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    joined.select("page_id", "url", "body", "refers_to").mapInArrow(members, "member binary") \
        .select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\x00").text(path)


def _read_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each range; what does not make a whole one is passed on with its place."""
    place, start, order = None, b"", 0

    def rest(data: bytes) -> dict:
        return {"file": place[0], "block": place[1], "part": order, "data": data}

    for batch in batches:
        records, parts = [], []
        for value, file, block in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if (file, block) != place:
                if start:
                    parts.append(rest(start))
                place, start, order = (file, block), b"", 0
                if block == 0 and not value:
                    continue  # nothing stands before the first member
                candidate = value if block == 0 else MAGIC + value
            else:
                candidate = MAGIC + value
            order += 1
            data = _unpack(start + candidate)
            if data is None and start and (data := _unpack(candidate)) is not None:
                parts.append(rest(start))  # the end of a record that began in the range before
                order += 1
            start = b"" if data is not None else start + candidate
            if data and (record := parse_record(data)):
                records.append(record)
        yield _found(records, parts)
    if start:
        yield _found([], [rest(start)])


_PART = pa.struct([("file", pa.string()), ("block", pa.int64()), ("part", pa.int32()), ("data", pa.binary())])
_KINDS = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def _found(records: list[dict], parts: list[dict]) -> pa.RecordBatch:
    columns = [pa.array([r[f] for r in records] + [None] * len(parts), kind) for f, kind in zip(_FIELDS, _KINDS, strict=True)]
    return pa.RecordBatch.from_arrays([*columns, pa.array([None] * len(records) + parts, _PART)], [*_FIELDS, "rest"])


def _join_parts(rows: pa.Table) -> pa.Table:
    """Put the parts of one file that lie next to each other together until they unpack; empty members are skipped."""
    records, data = [], b""
    for row in sorted(rows.to_pylist(), key=lambda r: (r["block"], r["part"])):
        for before in (data, data.replace(_EMPTY_MEMBER, b"", 1)):
            if (whole := _unpack(before + row["data"])) is not None:
                break
        data = b"" if whole is not None else data + row["data"]
        records += [r] if whole and (r := parse_record(whole)) else []
    if data.replace(_EMPTY_MEMBER, b""):
        raise ValueError("an archive holds a damaged record")
    return pa.Table.from_batches([_found(records, [])]).drop_columns(["rest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files below ``path``: page id, type, the page referred to, payload, its size and digest.

    Files must not end in ``.gz``, else Spark unpacks them as one stream and cannot split them.
    """
    lines = spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))
    found = lines.mapInArrow(_read_range, f"{_RECORD}, rest struct<file: string, block: long, part: int, data: binary>")
    torn = materialize(found.where("rest is not null").select("rest.*"))
    whole = found.where("rest is null").drop("rest")
    return whole.unionByName(torn.groupBy("file").applyInArrow(_join_parts, _RECORD))


def archive_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared work folder and list the records read back."""
    path = new_work_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
