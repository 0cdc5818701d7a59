"""Write pages to WARC archives and read them back in parallel.

Every record is a gzip member of its own. A reading task gets a byte range of
an archive, looks for the gzip magic number, and accepts a place if the member
there starts with a WARC header. It owns the records that start inside its
range and reads past the end of the range to finish the last one, so archives
of any size split over many tasks without an index.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stratus.llm.tables import slices, written
from stratus.session import fresh_folder

MAGIC = b"\x1f\x8b\x08"
RECORD = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
          ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``pages`` with ``payload_digest`` and ``refers_to``.

    Of pages with the same html of at least ``least_bytes`` bytes, all but
    that with the smallest page_id refer to it. A null html is an empty one.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.withColumn("payload_digest", F.sha2(html, 256))
    repeated = (pages.filter(F.octet_length(html) >= least_bytes)
                .groupBy("payload_digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"))
                .filter("pages > 1").withColumnRenamed("payload_digest", "digest"))
    return (pages.join(written(repeated.drop("pages"), "repeated-pages"),
                       F.col("payload_digest") == F.col("digest"), "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("first_page"), F.col("first_page")))
            .drop("digest", "first_page"))


def record(page_id: int, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the whole response, or a revisit without payload."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(0x21, 0x7F)))) if url else f'urn:page:{page_id}'}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) below ``folder``; returns the
    archives as ``path, bytes, records``.

    ``folder`` is a path or URI that all executors can write. A task that is
    run again writes new files; only those of tasks that succeeded are listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, path, size, count = None, "", 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [count]})

        for batch in slices(batches, "html"):
            for page in batch.to_pylist():
                if out is None:
                    path, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{path}", compression=None)
                packer = zlib.compressobj(3, wbits=31)
                member = packer.compress(record(page["page_id"], page["url"], page["html"],
                                                page["payload_digest"], page["refers_to"], date)) + packer.flush()
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= file_bytes:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    columns = ["page_id", "url", "html", "payload_digest", "refers_to"]
    files = with_revisits(pages.select("page_id", "url", "html")).select(columns).mapInArrow(
        write, "path string, bytes long, records long")
    return written(files, "archives").withColumn("path", F.concat(F.lit(folder + "/"), "path"))


def members(source: pa.NativeFile, start: int, end: int, step: int = 1 << 20) -> Iterator[bytes]:
    """Content of the WARC members that start from ``start`` to before ``end``."""
    buffer, base = bytearray(), start  # bytes of the file from base on

    def more() -> bool:
        source.seek(base + len(buffer))
        data = source.read(step)
        buffer.extend(data)
        return bool(data)

    at = start
    while at < end:
        if at - base > step:
            del buffer[:at - base]
            base = at
        place = buffer.find(MAGIC, at - base)
        if place < 0:
            at = max(at, base + len(buffer) - len(MAGIC) + 1)
            if not more():
                return
            continue
        at = base + place
        if at >= end:
            return
        unpacker, content, fed = zlib.decompressobj(31), [], place
        try:
            while not unpacker.eof:
                if fed == len(buffer) and not more():
                    raise zlib.error("the archive ends inside a record")
                chunk = bytes(buffer[fed:fed + step])
                content.append(unpacker.decompress(chunk))
                fed += len(chunk)
                if sum(map(len, content[:8])) >= 5 and not b"".join(content[:8]).startswith(b"WARC/"):
                    raise zlib.error("not a record")
        except zlib.error:
            at += 1  # the magic number by chance, or a damaged record
            continue
        at = base + fed - len(unpacker.unused_data)
        yield b"".join(content)


def parsed(content: bytes, with_payload: bool) -> dict:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    whole = fields["WARC-Type"] == "response"
    target = fields.get("WARC-Refers-To")
    return {"page_id": int(fields["WARC-Record-ID"][10:-1]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "payload_bytes": len(payload) if whole else size,
            "payload_digest": hashlib.sha256(payload).hexdigest() if whole
            else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "refers_to": int(target[10:-1]) if target else None, **({"payload": payload} if with_payload else {})}


def read_archives(archives: DataFrame, range_bytes: int = 16 << 20, with_payload: bool = True) -> DataFrame:
    """The records of ``archives`` (``path, bytes``): ``page_id, url,
    record_type, payload_bytes, payload_digest, refers_to`` and, if asked for,
    ``payload``. Digests of responses are computed from what was read; a
    revisit has no payload and states that of the page it refers to. Damaged
    records are left out.
    """
    arrow = pa.schema(RECORD if with_payload else RECORD[:-1])
    ranges = archives.filter("bytes > 0").select("path", "bytes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(part["path"])
                with store.open_input_file(path) as source:
                    rows, size = [], 0
                    for content in members(source, part["start"], min(part["start"] + range_bytes, part["bytes"])):
                        rows.append(parsed(content, with_payload))
                        size += len(content)
                        if size > 4 << 20 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, arrow)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, from_arrow_schema(arrow))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as they read back."""
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), fresh_folder(spark, "warc"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
