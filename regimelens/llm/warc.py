"""WARC archives written and read as a table of payload chunks.

A payload travels as rows of (record, chunk number, bytes), so a Python task never holds a large
page whole: the writer streams the chunks into a gzip member per record, the reader streams
them out again, and both carry the digest along. Pages with equal payloads are stored once; the
others become revisit records that refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.files import open_store
from regimelens.session import run_folder

CHUNK_BYTES = 1 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def write_archives(pages: DataFrame, date: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Writes one record per page and returns the paths of the archives.

    The payload is the page's text in UTF-8, null as empty. Of pages with equal payloads of at
    least ``revisit_bytes`` the one with the largest id is the response and the others revisit
    it. ``date`` is the time of capture as in 2024-01-31T00:00:00Z, the present time by default. Rows that repeat an id with
    the same payload each get a record of the same kind; a null url is left out.
    """
    spark = pages.sparkSession
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = run_folder(spark, "warc")
    page = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    stored = page.groupBy("sha1").agg(F.max("page_id").alias("stored_id"))
    records = page.join(stored, "sha1").withColumn(
        "refers_to", F.when((F.col("payload_bytes") >= revisit_bytes) & (F.col("page_id") < F.col("stored_id")),
                            F.col("stored_id")))
    # A revisit has one chunk, without bytes.
    size = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    last = F.greatest(F.ceil(size / chunk_bytes) - 1, F.lit(0)).cast("int")
    chunks = records.withColumn("size", size).withColumn("chunk", F.explode(F.sequence(F.lit(0), last))).select(
        "page_id", "url", "sha1", "payload_bytes", "refers_to", "chunk", (F.col("chunk") == last).alias("last"),
        F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
        .alias("bytes"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, gz, digest = f"{folder}/archives/{uuid.uuid4().hex}.warc.gz", None, None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    store, at = open_store(path)
                    store.create_dir(at.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(at, compression=None)
                if row.chunk == 0:
                    gz, digest = zlib.compressobj(1, wbits=31), hashlib.sha1()
                    out.write(gz.compress(_header(row, date)))
                if row.bytes:
                    digest.update(row.bytes)
                    out.write(gz.compress(row.bytes))
                if row.last:
                    if pd.isna(row.refers_to) and digest.hexdigest() != row.sha1:
                        raise ValueError(f"the chunks of page {row.page_id} don't make up its payload")
                    out.write(gz.compress(b"\r\n\r\n") + gz.flush())
        if out:
            out.close()
            yield pd.DataFrame({"path": [path]})

    chunks.mapInPandas(write, "path string").write.parquet(f"{folder}/table")
    return spark.read.parquet(f"{folder}/table")


def _header(row, date: str) -> bytes:
    """The record's header, and the HTTP header that starts its block."""
    fields = {"WARC-Record-ID": f"<urn:page:{row.page_id}>", "WARC-Date": date}
    if row.url:
        fields["WARC-Target-URI"] = row.url.replace("\r", "").replace("\n", "")
    size = row.payload_bytes
    if pd.isna(row.refers_to):
        fields["WARC-Type"] = "response"
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{int(row.refers_to)}>"}
        size = 0
    fields |= {
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.sha1)).decode(),
        # The length of the full payload, which a revisit doesn't hold.
        "WARC-Payload-Length": row.payload_bytes,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(_HTTP) + size,
    }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + _HTTP


def read_chunks(path: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[dict[str, str], int, bytes, bool]]:
    """(header fields, chunk number, payload bytes, whether it is the last) for every chunk of an archive."""
    store, at = open_store(path)
    with store.open_input_stream(at, compression=None) as raw:
        data = _inflated(raw, chunk_bytes)
        held = bytearray()

        def fill(n: int) -> None:
            while len(held) < n:
                held.extend(next(data))

        while True:
            while b"\r\n\r\n" not in held:
                more = next(data, None)
                if more is None:
                    return
                held.extend(more)
            head, _, _ = held.partition(b"\r\n\r\n")
            del held[:len(head) + 4]
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            left = int(fields["Content-Length"])
            fill(len(_HTTP))
            skip = held.index(b"\r\n\r\n") + 4
            del held[:skip]
            left -= skip
            number = 0
            while True:
                size = min(left, chunk_bytes)
                fill(size)
                left -= size
                yield fields, number, bytes(held[:size]), not left
                del held[:size]
                number += 1
                if not left:
                    break
            fill(4)
            del held[:4]


def _inflated(raw, chunk_bytes: int) -> Iterator[bytes]:
    """The bytes of all gzip members, in parts of bounded size."""
    gz = zlib.decompressobj(31)
    while data := raw.read(1 << 16):
        while data:
            if gz.eof:
                gz = zlib.decompressobj(31)
            yield gz.decompress(data, chunk_bytes)
            data = gz.unused_data if gz.eof else gz.unconsumed_tail


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives: page_id, payload_bytes, payload_digest, record_type and refers_to.

    The length and digest of a response are those of the payload read, not of its header.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows, digest, size = [], None, 0
                for fields, number, data, last in read_chunks(path):
                    if number == 0:
                        digest, size = hashlib.sha1(), 0
                    digest.update(data)
                    size += len(data)
                    if last:
                        page, kind = _page(fields["WARC-Record-ID"]), fields["WARC-Type"]
                        if kind == "revisit":
                            rows.append((page, int(fields["WARC-Payload-Length"]),
                                         fields["WARC-Payload-Digest"].removeprefix("sha1:"), kind,
                                         _page(fields["WARC-Refers-To"])))
                        else:
                            rows.append((page, size, base64.b32encode(digest.digest()).decode(), kind, None))
                table = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield table.astype({"refers_to": "Int64", "page_id": "Int64"})

    # The table of archives is so small that Spark would read them all in one task.
    return archives.select("path").repartition(max(archives.count(), 1), "path").mapInPandas(read, RECORD)


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(float(number)) if number not in ("nan", "None", "<NA>") else None
