"""Web archives: write pages as WARC records and read archives as a table of payload chunks.

Reading never holds a record.  A task streams its archive and gives one row per
``(record_id, chunk_no)``, and every row carries the payload's length and SHA-1 up
to and including that chunk.  So the last chunk of a record has the totals, and
no grouping is needed to get them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.columns import whole_text
from tidewatch.sources.tables import materialise
from tidewatch.workspace import new_work_dir

ID_PREFIX = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
    ("stated_bytes", pa.int64()), ("stated_digest", pa.string()), ("chunk_no", pa.int32()), ("is_last", pa.bool_()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("data", pa.binary())])
CHUNK_TABLE = ("record_id string, record_type string, refers_to string, target_uri string, stated_bytes long, "
               "stated_digest string, chunk_no int, is_last boolean, payload_bytes long, payload_digest string, "
               "data binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives state it: four groups of 40 bits, eight digits each."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   min_revisit_bytes: int = 0) -> None:
    """Write one record per page as gzip-compressed WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the smallest id is a response; the others are revisits that refer to it
    and store no payload.  A null body is an empty payload, and a null URL is
    left out.  Rows that repeat the response's id as well are responses too.
    """
    body = whole_text(F.col(body_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("body"))
    digests = materialise(rows.select("id", F.octet_length("body").alias("size"), base32_sha1(F.col("body")).alias(
        "digest")), "payload-digests").filter(F.col("size") >= min_revisit_bytes)
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Written first, so that Spark knows its size and sends the pages themselves around only if it must.
    revisits = materialise(digests.join(first, "digest").filter("id > first").select("id", "digest", "first").distinct(),
                           "revisits")

    line = "\r\n"
    joined = rows.withColumn("digest", base32_sha1(F.col("body"))).join(revisits, ["id", "digest"], "left")
    revisit = F.col("first").isNotNull()
    name = lambda c: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: "),
                    F.octet_length("body"), F.lit(line * 2))
    stored = F.when(revisit, "").otherwise(F.col("body"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    uri = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    record = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{line}WARC-Record-ID: "), name("id"), F.lit(f"{line}WARC-Date: "), now,
        F.coalesce(F.concat(F.lit(f"{line}WARC-Target-URI: "), uri), F.lit("")),
        F.when(revisit, F.concat(F.lit(f"{line}WARC-Profile: {PROFILE}{line}WARC-Refers-To: "), name("first")))
        .otherwise(""),
        F.lit(f"{line}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit(f"{line}Content-Type: application/http; msgtype=response{line}Content-Length: "),
        F.octet_length("http") + F.octet_length("stored"), F.lit(line * 2), F.col("http"), F.col("stored"))
    # Records end with two line ends, which is what the text writer puts after each row.
    (joined.withColumn("http", http).withColumn("stored", stored).select(record.alias("value"))
     .write.option("lineSep", line * 2).option("compression", "gzip").text(path))


def _fields(file: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, by lower-case name, and the bytes read."""
    fields, size = {}, 0
    while line := file.readline():
        size += len(line)
        if not line.strip():
            break
        key, _, value = line.decode("utf-8", "replace").partition(":")
        fields[key.strip().lower()] = value.strip()
    return fields, size


def record_chunks(file: io.BufferedReader, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    """Rows of :data:`CHUNKS` for one archive, read from front to back."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head, _ = _fields(file)
        left, http = int(head["content-length"]), {}
        if head.get("content-type", "").startswith("application/http") and left:
            http, size = _fields(file)
            left -= size
        about = (head["warc-record-id"].strip("<>"), head["warc-type"],
                 head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None, head.get("warc-target-uri"),
                 int(http["content-length"]) if "content-length" in http else None,
                 head.get("warc-payload-digest", "").removeprefix("sha1:") or None)
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            data = file.read(min(chunk_bytes, left))
            if left and not data:
                raise EOFError(f"{about[0]} ends {left} bytes early")
            left -= len(data)
            done += len(data)
            digest.update(data)
            yield (*about, number, not left, done, base64.b32encode(digest.digest()).decode(),
                   data if with_data else None)
            number += 1
            if not left:
                break


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """The archives in ``path`` as a table with a row per record and chunk.

    A record without a payload has one row with an empty chunk.  ``stated_bytes``
    and ``stated_digest`` are what the record says of its full payload, which a
    revisit doesn't store.  Files may be plain or gzip-compressed and in any store
    that Arrow opens.
    """

    def rows_of(uri: str) -> Iterator[tuple]:
        store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
        with store.open_input_stream(name, compression="gzip" if name.endswith(".gz") else None) as stream:
            yield from record_chunks(io.BufferedReader(stream, 1 << 20), chunk_bytes, with_data)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*rows), CHUNKS)], schema=CHUNKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for uri in (uri.as_py() for b in batches for uri in b.column("path")):
            for row in rows_of(uri):
                rows.append(row)
                held += 500 + len(row[-1] or b"")
                if held > 8 << 20:
                    yield batch(rows)
                    rows, held = [], 0
        if rows:
            yield batch(rows)

    return spark.read.format("binaryFile").load(path).select("path").mapInArrow(run, CHUNK_TABLE)


def archive_round_trip(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                       min_revisit_bytes: int = 0) -> DataFrame:
    """Archive every page and list what the archives hold: one row per page.

    Returns the id, the length and digest of the full payload, the record's type
    and the id of the page that a revisit refers to.
    """
    path = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages, path, id_col, url_col, body_col, min_revisit_bytes)
    kind = pages.schema[id_col].dataType
    page = lambda c: F.nullif(F.substring(c, len(ID_PREFIX) + 1, 1 << 30), F.lit("")).cast(kind)
    revisit = F.col("record_type") == "revisit"
    return read_chunks(pages.sparkSession, path, with_data=False).filter("is_last").select(
        page("record_id").alias(id_col),
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
