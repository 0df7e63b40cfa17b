"""Web archives: write records as WARC files and read such files back, in tasks that share one file.

Every record is a gzip member of its own, as web archives are stored, so a file can be read from any member on.
The writer stores equal payloads once; the other records that have them refer to the one that is stored. The
reader cuts files into byte ranges. The task that has a range looks for the gzip magic number, decodes what may be
a member as far as its WARC header to tell it from compressed data that only looks alike, and owns the records
that start inside its range, even where they end outside.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellgrid.llm.storage import written

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:record:"

# Compressed bytes that one task reads, and uncompressed ones that it hands on at a time.
RANGE_BYTES = 32 << 20
BATCH_BYTES = 16 << 20
# Payloads that more than this share of all records have are few enough to be sent to every task.
COMMON = 0.001

RECORDS = pa.schema([
    ("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
RECORDS_DDL = ("record_id bigint, record_type string, refers_to bigint, url string, payload_bytes bigint, "
               "payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    """The payload's SHA-1 in upper-case base32, as web archives spell it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(record_id: int | None) -> str:
    return f"<{ID_PREFIX}{'none' if record_id is None else record_id}>"


def _number(urn: str | None) -> int | None:
    value = (urn or "").strip("<>").removeprefix(ID_PREFIX)
    return int(value) if re.fullmatch(r"-?[0-9]+", value) else None


def member(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit of the record ``refers_to``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _urn(record_id), "WARC-Date": date}
    if url is not None:
        # Line breaks and other control characters would end the header line.
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http;msgtype=response",
               "Content-Length": str(len(block))}
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(header.encode() + block + b"\r\n\r\n") + packer.flush()


def _with_originals(records: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``refers_to``: of records with equal payloads the largest record_id, null for that record itself.

    Payloads that very many records share would all meet in one task, so these few are looked up from a broadcast
    table, and their records get a key of their own in the join of the others.
    """
    records = records.withColumn("_digest", F.sha1("payload"))
    groups = records.where(F.length("payload") >= least_bytes).groupBy("_digest").agg(
        F.max("record_id").alias("_last"), F.count(F.lit(1)).alias("_n"))
    total = records.count()
    groups = written(groups.where("_n > 1"), "archive-payloads")
    common = F.broadcast(groups.where(F.col("_n") > COMMON * total).select(F.col("_digest").alias("_common"), F.col("_last").alias("_first")))
    rare = groups.where(F.col("_n") <= COMMON * total).select(F.col("_digest").alias("_rare"), "_last")
    marked = records.join(common, F.col("_digest") == F.col("_common"), "left")
    key = F.when(F.col("_common").isNull(), F.col("_digest")).otherwise(F.concat(F.lit("-"), F.coalesce(F.col("record_id").cast("string"), F.lit(""))))
    joined = marked.withColumn("_key", key).join(rare, F.col("_key") == F.col("_rare"), "left")
    last = F.when(F.length("payload") >= least_bytes, F.coalesce("_first", "_last"))
    return joined.select("record_id", "url", "payload", F.when(~last.eqNullSafe(F.col("record_id")), last).alias("refers_to"))


def write_archives(records: DataFrame, folder: str, least_bytes: int = 0, date: str = "2027-01-01T00:00:00Z") -> None:
    """Write ``records`` (``record_id, url, payload``) as ``*.warc.gz`` files in the new folder ``folder``.

    Of records with equal payloads of at least ``least_bytes`` bytes the one with the largest record_id is stored
    as a response; the others revisit it. Smaller payloads are stored every time. A null payload counts as empty;
    a null url is left out, and spaces and control characters in urls are percent-encoded; rows that repeat the largest record_id are stored each. Each task writes one file under a
    temporary name and renames it when it is whole, so a repeated task replaces its file.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    ready = _with_originals(records.select(F.col("record_id").cast("long"), "url", payload.alias("payload")), least_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        temporary, count = f"{root}/_{uuid.uuid4().hex}", 0
        with files.open_output_stream(temporary) as out:
            for batch in batches:
                for record_id, url, payload, refers_to in zip(*(batch.column(i) for i in range(4))):
                    out.write(member(record_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                    count += 1
        files.move(temporary, f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz")
        yield pa.RecordBatch.from_arrays([pa.array([count], pa.int64())], names=["records"])

    ready.mapInArrow(write, "records bigint").agg(F.sum("records")).collect()


def decode(read: Callable[[int, int], bytes], start: int, most: int | None = None) -> tuple[bytes, int] | None:
    """The record in the gzip member at byte ``start`` and the byte after it; None if no WARC record starts there.

    ``read(position, length)`` gives bytes of the file.
    """
    unpacker, parts, position, step, seen = zlib.decompressobj(wbits=31), [], start, 4096, b""
    while not unpacker.eof:
        chunk = read(position, step)
        if not chunk:
            return None
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            return None
        if len(seen) < len(VERSION):
            seen += parts[-1][: len(VERSION)]
            if not VERSION.startswith(seen[: len(VERSION)]):
                return None
        position += len(chunk)
        step = min(2 * step, 1 << 20)
    return (b"".join(parts), position - len(unpacker.unused_data)) if seen.startswith(VERSION) else None


def members(read: Callable[[int, int], bytes], low: int, high: int) -> Iterator[bytes]:
    """The records whose gzip members start from byte ``low`` up to, but not at, ``high``."""
    window = read(low, high - low + len(MAGIC) - 1)

    def near(position: int, length: int) -> bytes:
        inside = window[position - low : position - low + length]
        return inside if len(inside) == length else read(position, length)

    position = low
    while (found := window.find(MAGIC, position - low)) >= 0 and low + found < high:
        record = decode(near, low + found)
        if record:
            yield record[0]
        position = record[1] if record else low + found + 1


def parse(record: bytes) -> tuple:
    """A record as a row of ``RECORDS``; ``payload`` is null for revisits, whose length and digest are as stated."""
    header, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {name.lower(): value for name, value in fields.items()}
    http, _, payload = block[: int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    size = re.search(rb"(?i)^content-length: *([0-9]+)", http, re.MULTILINE)
    stored = kind != "revisit"
    return (
        _number(fields.get("warc-record-id")), kind, _number(fields.get("warc-refers-to")), fields.get("warc-target-uri"),
        len(payload) if stored else int(size[1]) if size else None,
        digest(payload) if stored else fields.get("warc-payload-digest", "").removeprefix("sha1:"),
        payload if stored else None)


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The HTTP records of all ``*.warc.gz`` files in ``folder``, as rows of ``RECORDS``.

    Files need a gzip member for each record. Members that are cut short are skipped. A payload that itself is a
    web archive is safe as long as it does not appear uncompressed inside its member.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    ranges = files.where("length > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("low"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, low in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                files, name = FileSystem.from_uri(path)
                with files.open_input_file(name) as source:
                    end, rows, held = source.size(), [], 0
                    for record in members(lambda at, length: source.read_at(max(0, min(length, end - at)), at), low, min(low + range_bytes, end)):
                        rows.append(parse(record))
                        held += len(record)
                        if held > BATCH_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    # One task for each range: ranges are few next to records, and all about equally large.
    count = max(1, ranges.count())
    return ranges.repartition(count, "path", "low").mapInArrow(scan, RECORDS_DDL)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), RECORDS)], schema=RECORDS)
