"""Write pages to WARC archives and read records back through an index.

Archives are files of compressed records, one gzip member each, so a record can be read on its
own.  The index has the file, offset and length of every record with its URL and digest.
Readers choose rows of the index first and then fetch only those bytes, neighbours together.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import map_arrow, utf8
from stratus.session import bounded_broadcast, scratch_path, write_and_read
from stratus.sources.tables import load

#: Records at most this many bytes apart are fetched in one read.
READ_GAP = 64 * 1024
#: Bytes that one read fetches at most, unless a single record is longer.
READ_LENGTH = 8 * 1024 * 1024

INDEX = "file string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORD = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
          "refers_to long, payload binary")
_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> tuple[bytes, str]:
    """A compressed record and its payload digest; a revisit names its response and has no payload."""
    digest = payload_digest(payload)
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{_ID}{page}>" if page is not None else f"WARC-Record-ID: <{uuid.uuid4().urn}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0), digest


def decode_record(data: bytes) -> dict:
    """The fields of ``RECORD`` from a compressed record, except for the URL."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))

    def page(name: str) -> int | None:
        value = fields.get(name, "").strip("<>")
        return int(value.removeprefix(_ID)) if value.startswith(_ID) else None

    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": size,
            "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record; returns the index.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest
    ``page_id`` is a response and the others revisit it.  Null html is an empty payload; a null
    URL is left out; rows that repeat a ``page_id`` with the same payload are all responses.  Each
    task writes one new file in ``folder``, which all executors must reach.  The index names only
    files of tasks that succeeded, so a task that is run again does no harm.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), utf8("html").alias("payload"))
    rows = rows.withColumn("key", F.when(F.length("payload") >= least_bytes, F.sha1("payload")))
    shared = write_and_read(rows.where("key IS NOT NULL").groupBy("key")
                            .agg(F.max("page_id").alias("response"), F.min("page_id").alias("other"))
                            .where("response != other").select("key", "response"),
                            scratch_path(pages.sparkSession, "shared-payloads"))
    rows = rows.join(bounded_broadcast(shared), "key", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("response")),
                                            F.col("response")).alias("refers_to"))
    target = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pa.fs.FileSystem.from_uri(target)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        index = []
        for batch in batches:
            if out is None:
                files.create_dir(base)
                out = files.open_output_stream(f"{base}/{name}", compression=None)
            for row in zip(*batch.columns):
                page, url, payload, refers_to = (value.as_py() for value in row)
                data, digest = encode_record(page, url, payload, refers_to)
                out.write(data)
                index.append({"file": f"{target}/{name}", "offset": offset, "length": len(data), "page_id": page,
                              "url": url, "digest": digest,
                              "record_type": "response" if refers_to is None else "revisit"})
                offset += len(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(index)

    return write_and_read(map_arrow(rows, run, INDEX), scratch_path(pages.sparkSession, "warc-index"))


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read records that come sorted by file and offset, joining neighbours into one read."""
    def records(run: list[dict]) -> pa.RecordBatch:
        files, path = pa.fs.FileSystem.from_uri(run[0]["file"])
        start, end = run[0]["offset"], run[-1]["offset"] + run[-1]["length"]
        with files.open_input_file(path) as source:
            data = source.read_at(end - start, start)
        found = []
        for row in run:
            at = row["offset"] - start
            found.append({"url": row["url"], **decode_record(data[at:at + row["length"]])})
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        return pa.RecordBatch.from_pylist(found, schema=schema)

    run: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if run and (row["file"] != run[0]["file"]
                        or row["offset"] - run[-1]["offset"] - run[-1]["length"] > READ_GAP
                        or row["offset"] + row["length"] - run[0]["offset"] > READ_LENGTH):
                yield records(run)
                run = []
            run.append(row)
    if run:
        yield records(run)


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of an index name; choose them with filters on the index.

    Stretches of neighbouring records are dealt to tasks and read in order.  Revisits have no
    payload, but the digest and length of the page they refer to.
    """
    held = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    stretch = F.floor(F.col("offset") / READ_LENGTH)
    rows = index.select("file", "offset", "length", "url", stretch.alias("stretch"))
    return map_arrow(rows.repartition(1 + held // READ_LENGTH, "file", "stretch").sortWithinPartitions("file", "offset")
                     .select("file", "offset", "length", "url"), _fetch, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table, read the archives back and describe each record."""
    index = write_archives(load(spark, folder, "pages"), scratch_path(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
