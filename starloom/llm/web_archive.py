"""Web archives (WARC) with an index, and reads of selected records through it.

Writing a record notes its file, offset, length, address and payload digest in
an index.  Reading sorts the wanted index rows by file and offset, so each task
fetches neighbouring records with one range read and never scans an archive.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import stored

#: A new archive is begun once the open one holds this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Records are fetched together if at most this many bytes lie between them ...
GAP_BYTES = 1 << 16
#: ... and the read stays below this size (one larger record is read alone).
READ_BYTES = 4 << 20
#: One task reads about this many bytes of the archives.
TASK_BYTES = 64 << 20
#: Rows are sent on once their payloads reach this many bytes.
SENT_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("record_id string, url string, file string, offset bigint, length bigint, "
         "payload_digest string, record_type string")
RECORDS = ("record_id string, url string, record_type string, refers_to string, "
           "payload_bytes bigint, payload_digest string, payload binary")


#: Spark's names of stores that pyarrow knows by another one.
STORES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs", "wasb": "abfs", "wasbs": "abfs"}


def archive_address(folder: str, default_store: str = "file:///") -> str:
    """``folder`` as an address for pyarrow; one without a scheme lies in ``default_store``."""
    if not re.match(r"\w+:", folder):
        folder = default_store.rstrip("/") + os.path.abspath(folder)
    scheme, _, path = folder.partition(":")
    return f"{STORES.get(scheme, scheme)}:{path if path.startswith('//') else '//' + path}"


def _located(spark: SparkSession, folder: str) -> str:
    return archive_address(folder, spark.conf.get("spark.hadoop.fs.defaultFS", "file:///"))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, date: str, payload: bytes, digest: str,
                refers_to: str | None) -> bytes:
    """One gzip member with a response, or a revisit (without payload) of ``refers_to``."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
            f"WARC-Record-ID: <urn:record:{record_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;=-._~"))
    if refers_to:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    else:
        block += payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") \
        + packer.flush()


def read_record(member: bytes) -> tuple:
    """The fields of ``RECORDS`` from one gzip member."""
    data = zlib.decompress(member, wbits=31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])

    def named(key: str) -> str | None:
        return fields[key][len("<urn:record:"):-1] if key in fields else None

    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (named("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, named("WARC-Refers-To"),
            size, digest, payload if kind == "response" else None)


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z",
                   revisit_bytes: int = 0) -> DataFrame:
    """Archive each row of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes the one
    with the smallest id is stored, and the others become revisits of it.  A
    null ``html`` is an empty payload.  A page without an id is always stored,
    under an empty record id.  Each task attempt writes files of its own, and
    the index names only those of attempts that ended, so lost executors leave
    unused files but no wrong entries.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    keyed = stored(pages.where("page_id is not null").select("page_id", F.sha1(body).alias("digest"),
                                                             F.length(body).alias("bytes")), "digests")
    firsts = keyed.where(F.col("bytes") >= revisit_bytes).groupBy("digest") \
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = stored(keyed.join(firsts, "digest").where("page_id > refers_to")
                      .select("page_id", "refers_to").distinct(), "revisits")

    address = _located(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(address)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, first in zip(*(batch.column(i) for i in range(4)), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
                digest, record_id = payload_digest(payload), page_id.as_py() or ""
                member = warc_record(record_id, url.as_py(), date, payload, digest, first.as_py())
                out.write(member)
                rows.append((record_id, url.as_py(), name, at, len(member), digest,
                             "revisit" if first.is_valid else "response"))
                at += len(member)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if i in (3, 4) else pa.string())
                 for i, c in enumerate(zip(*rows, strict=True))], names=[c.split()[0] for c in INDEX.split(", ")])
        if out:
            out.close()

    written = pages.select("page_id", "url", "html").join(revisits, "page_id", "left").select(
        F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string")) \
        .mapInArrow(write, INDEX)
    return stored(written, "archive-index")


def read_archives(index: DataFrame, folder: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Read the records that ``index`` names; see ``RECORDS`` for the columns.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also
    for revisits, whose ``payload`` is null.  A response that does not match
    its digest raises an error.  The number of tasks follows the size of the
    wanted records: about ``task_bytes`` each.
    """
    address = _located(index.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(address)
        for batch in batches:
            names, offsets, lengths = (batch.column(i).to_pylist() for i in range(3))
            rows, size, start = [], 0, 0
            while start < len(names):
                stop = start + 1
                while (stop < len(names) and names[stop] == names[start]
                       and offsets[stop] - offsets[stop - 1] - lengths[stop - 1] <= GAP_BYTES
                       and offsets[stop] + lengths[stop] - offsets[start] <= READ_BYTES):
                    stop += 1
                with store.open_input_file(f"{path}/{names[start]}") as source:
                    data = source.read_at(offsets[stop - 1] + lengths[stop - 1] - offsets[start],
                                          offsets[start])
                for i in range(start, stop):
                    begin = offsets[i] - offsets[start]
                    rows.append(read_record(data[begin:begin + lengths[i]]))
                    size += len(rows[-1][-1] or b"")
                    if size >= SENT_BYTES or i == len(names) - 1:
                        yield _records(rows)
                        rows, size = [], 0
                start = stop

    wanted = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, -(-wanted // task_bytes))
    return index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset") \
        .sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [column.split()[0] for column in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` in ``folder``, read every record back and describe it.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to`` (null for responses).
    """
    kind = pages.schema["page_id"].dataType
    records = read_archives(write_archives(pages, folder), folder)
    return records.select(
        F.nullif(F.col("record_id"), F.lit("")).cast(kind).alias("page_id"), "payload_bytes",
        "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url")
