"""WARC archives compressed record by record with a Zstandard dictionary of their own."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import sized, written
from quarry.session import run_folder

#: Frame that readers skip and that holds the dictionary, at the start of each archive.
DICTIONARY_MAGIC = 0x184D2A5D
#: An empty frame that readers skip. Spark's text writer puts it between records, where it does no harm.
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
_SKIPPED = range(0x184D2A50, 0x184D2A60)
_FRAME = 0xFD2FB528


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, written_at: str) -> bytes:
    """One record: the page's HTTP response, or for a revisit its header alone."""

    def name(page: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page}')}>"

    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {written_at}"]
    if url:
        fields.append("WARC-Target-URI: " + "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url))
    if page_id is not None:
        fields.append(f"Page-ID: {page_id}")
    if refers_to is None:
        block += payload
    else:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to)}", f"Refers-To-Page-ID: {refers_to}"]
    fields += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, records: int = 2000, size: int = 64 << 10) -> bytes:
    """A dictionary built from about `records` of the records to come, chosen by the hash of their page id.

    Only the first 32 KB of each chosen page are looked at. Too few records to train on serve as they are.
    """
    every = max(1, pages.count() // records)
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).limit(2 * records)
    rows = chosen.select("page_id", "url", F.substring(F.coalesce("html", F.lit("")), 1, 32 << 10).alias("html")).toArrow().to_pylist()
    samples = [_record(r["page_id"], r["url"], r["html"].encode(), "0" * 40, None, "2000-01-01T00:00:00Z") for r in rows]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size] or b"WARC/1.1\r\n"


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 1000) -> None:
    """Write one record for each row of `pages` (page_id, url, html), one archive for each partition.

    Records with equal payloads of at least `revisit_bytes` are stored once, for the largest page id; the
    others refer to it. A null html is an empty payload; a null page id or url leaves out its field,
    and rows without an id are never revisits. Repeated rows are records of their own: those with the
    largest id are all responses. Spark's own writer commits the files, so a lost executor
    or a repeated task leaves no trace. Every archive starts with the dictionary in a frame that
    readers skip, followed by a frame for each record.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    dictionary = train_dictionary(pages)
    pages = pages.withColumn("digest", F.sha1("html"))
    payloads = pages.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("page_id").alias("n"))
    copied = written(payloads.where("n > 1").select("digest", "first"), "payloads")
    pages = pages.join(sized(copied), "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in (r for piece in range(0, batch.num_rows, 500) for r in batch.slice(piece, 500).to_pylist()):
                record = _record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], now)
                frames.append(compressor.compress(record))
                if len(frames) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
                    frames = []
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    frames = pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.text(path, lineSep=EMPTY_FRAME)


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that begins at `at` ends: after its header, its blocks and its checksum."""
    descriptor = data[at + 4]
    single = descriptor >> 5 & 1
    at += 5 + (1 - single) + (0, 1, 2, 4)[descriptor & 3] + (single, 2, 4, 8)[descriptor >> 6]
    while True:
        block = int.from_bytes(data[at : at + 3], "little")
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        if block & 1:
            return at + 4 * (descriptor >> 2 & 1)


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and the block of each record of an archive."""
    view, at, reader = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic in _SKIPPED:
            if magic == DICTIONARY_MAGIC:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[at + 8 : at + 8 + size]))
            at += 8 + size
            continue
        if magic != _FRAME:
            raise ValueError(f"no Zstandard frame at byte {at}")
        end = _frame_end(view, at)
        head, _, rest = reader.decompress(view[at:end]).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record: page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload.

    A response's digest is taken from the payload that was read; a revisit has none and keeps its field.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"

    def whole(text: str | None) -> int | None:
        return None if text is None else int(text)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for archive in batch.column(0):
                rows: list[tuple] = []
                for fields, block in records(archive.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["WARC-Type"] == "revisit"
                    size = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"]) if revisit else len(payload)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()
                    rows.append((whole(fields.get("Page-ID")), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], whole(fields.get("Refers-To-Page-ID")), None if revisit else payload))
                    if len(rows) >= 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), form, strict=True)], schema=form)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), form, strict=True)], schema=form)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report how each page is stored."""
    path = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
