"""Convert ARC web archives to WARC, with revisit records for repeated payloads.

ARC is the older format: one header line a record, whose fields depend on the version that
the archive's first record declares, then as many bytes as the line says. WARC records get
identifiers, timestamps, types and digests made from them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.llm.common import stage

#: Header fields of a record line by ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
#: Archives are written with at most this many records each.
RECORDS_A_FILE = 5_000
#: Parsed records travel in batches of about this many bytes.
BATCH_BYTES = 8_000_000


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC archive: header fields by name, and ``block``, the bytes that follow."""
    at, fields = 0, ARC_FIELDS[1]
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)]
        if not line.strip():  # records may be parted by empty lines
            at += len(line) + 1
            continue
        version_block = line.startswith(b"filedesc://")
        names = ARC_FIELDS[1] if version_block else fields
        values = line.decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(names) - 1)  # an address may hold blanks
        if len(values) < len(names) or not values[-1].isdigit() or end < 0:
            raise ValueError(f"no ARC record line at byte {at}: {line[:80]!r}")
        length = int(values[-1])
        block = content[end + 1:end + 1 + length]
        if len(block) < length:
            raise ValueError(f"the record at byte {at} declares {length} bytes, {len(block)} are left")
        if version_block:
            fields = ARC_FIELDS[int(block.split(b" ", 1)[0])]
        else:
            yield dict(zip(names, values), block=block)
        at = end + 1 + length


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's header, with its empty line, and its payload; all is payload without a header."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (b"", block)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _tables(records: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for row in records:
        rows.append(row)
        size += sum(len(x) for x in row if isinstance(x, bytes)) + 500
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_arc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The captures in ARC archives (rows with their bytes in ``content``).

    Returns ``record_id`` (made from address, time, header and payload), ``uri``, ``ip``, ``date``, ``http_header``,
    ``payload_digest``, ``payload_bytes`` and, unless left out, ``payload``. Null archives have
    no records; a damaged archive fails the job.
    """
    def parse(batches):
        def records():
            for batch in batches:
                for content in batch.column("content"):
                    for r in arc_records(content.as_py() or b""):
                        header, payload = split_http(r["block"])
                        sha = digest(payload)
                        name = "\n".join((r["url"], r["date"], digest(header), sha))
                        d = r["date"].ljust(14, "0")
                        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}", r["url"], r["ip"],
                               f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z", header, sha, len(payload), *([payload] * payloads))
        text = [pa.string()] * 4
        yield from _tables(records(), names, [*text, pa.binary(), pa.string(), pa.int64(), *([pa.binary()] * payloads)])

    names = ["record_id", "uri", "ip", "date", "http_header", "payload_digest", "payload_bytes", *(["payload"] * payloads)]
    return archives.select("content").mapInArrow(
        parse, "record_id string, uri string, ip string, date string, http_header binary, payload_digest string, payload_bytes long"
        + ", payload binary" * payloads)


def write_warc(archives: DataFrame, path: str, order: Column, least_bytes: int = 0) -> None:
    """Convert ARC archives to gzipped WARC files in the new folder ``path``.

    Of equal payloads of at least ``least_bytes`` bytes the first by ``order`` is written in
    full; the others become revisit records that refer to it and hold their HTTP header alone.
    ``order`` may use the columns of ``read_arc`` but the payload. Payloads aren't shuffled
    unless so many repeat that the table of repeated digests is large.
    """
    firsts = (read_arc(archives, payloads=False).where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
              .agg(F.min_by(F.struct("record_id", "uri", "date"), F.struct(order, "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("payload_digest", "first"))
    records = read_arc(archives).join(stage(firsts, "repeated-payloads"), "payload_digest", "left")
    revisit = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False)) & (F.col("payload_bytes") >= least_bytes)
    length = F.octet_length("http_header") + F.when(revisit, 0).otherwise(F.col("payload_bytes"))

    def field(name, value):
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("uri")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                                 field("WARC-Refers-To", F.concat(F.lit("<"), "first.record_id", F.lit(">"))),
                                 field("WARC-Refers-To-Target-URI", F.col("first.uri")),
                                 field("WARC-Refers-To-Date", F.col("first.date")))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")), field("Content-Length", length.cast("string")), F.lit("\r\n"))
    # the writer's line end completes the two line ends that close a record
    record = F.concat(header.cast("binary"), "http_header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")), F.lit(b"\r\n\r"))
    (records.select(record.cast("string").alias("value")).write
     .option("compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_A_FILE).text(path))


def warc_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of every record in a WARC stream."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:80]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzipped WARC files under ``path``.

    Returns ``record_id``, ``record_type``, ``uri``, ``http_header``, ``payload_bytes``, ``payload_digest`` and
    ``refers_to`` (the record id that a revisit repeats). Size and digest of a full record are
    taken from its bytes, those of a revisit from its headers.
    """
    def parse(batches):
        def records():
            for batch in batches:
                for content in batch.column("content"):
                    for fields, block in warc_records(gzip.open(io.BytesIO(content.as_py()))):
                        header, payload = split_http(block)
                        size, sha = len(payload), None
                        if fields["warc-type"] == "revisit":
                            sha = fields["warc-payload-digest"].removeprefix("sha1:")
                            lines = (h.partition(b":") for h in header.lower().split(b"\r\n"))
                            size = next((int(v) for k, _, v in lines if k == b"content-length"), None)
                        yield (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-target-uri"], header, size,
                               sha or digest(payload), fields.get("warc-refers-to", "").strip("<>") or None)
        yield from _tables(records(), ["record_id", "record_type", "uri", "http_header", "payload_bytes", "payload_digest", "refers_to"],
                           [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, "record_id string, record_type string, uri string, http_header binary, payload_bytes long, "
                                   "payload_digest string, refers_to string")
