"""Web pages as WARC archives: a writer with revisit records, and a sequential reader.

An archive is a row of gzip members, one for each record, so a reader can stream it and start at
any record. A payload that several pages share is stored once; the other pages get revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import saved
from loanlens.session import checkpoint_root, ship_package, unique_name

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of an address; Spark writes local ones with a single slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def _head(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode() + b"\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit of the page ``refers_to``."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\n" + _head({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    head = b"WARC/1.1\r\n" + _head({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    return gzip.compress(head + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time. A member that is cut short is an error."""
    unpack, parts, rest = zlib.decompressobj(31), [], b""
    while rest or (rest := stream.read(CHUNK)):
        parts.append(unpack.decompress(rest))
        rest = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
    if any(parts):
        raise EOFError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse(member: bytes) -> dict[str, object]:
    """A record's page, type, payload and digest. ``verified`` tells if its length and digests hold."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["Content-Length"])
    block = rest[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page, original = (re.search(r"\d+|-\d+", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": page and int(page[0]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": original and int(original[0]), "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": digest,
        "payload": payload if response else None,
        "verified": len(block) == length and rest[length:] == b"\r\n\r\n"
        and fields["WARC-Block-Digest"] == f"sha1:{hashlib.sha1(block).hexdigest()}"
        and (not response or hashlib.sha1(payload).hexdigest() == digest),
    }


RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, verified boolean"
)


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 1000, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` into archives below ``folder``; return ``(archive, records)``.

    Of the pages that share a payload of at least ``min_revisit_bytes``, that with the largest id
    holds it. Null html is an empty payload. ``folder`` must be a place that all executors share.
    Each attempt of a task writes new files, and only those of finished tasks are returned, so a
    lost executor leaves no half archive in the result.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = (
        rows.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    )
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", F.when(F.col("holder") != F.col("page_id"), F.col("holder")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, name, records = None, "", 0
        for batch in batches:
            for row in batch.itertuples():
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, records = store.open_output_stream(f"{root}/{name}", compression=None), 0
                numbers = [None if pd.isna(n) else int(n) for n in (row.page_id, row.refers_to)]
                out.write(record(numbers[0], row.url, row.payload, row.digest, numbers[1], date))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [records]})

    return saved(rows.select("page_id", "url", "payload", "digest", "refers_to").mapInPandas(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The records of the archives named in the column ``archive``, read front to back.

    ``columns`` picks some of the columns of ``RECORDS``; a revisit has a null payload. Records whose length or
    digests don't hold come with ``verified`` false.
    """
    ship_package(archives.sparkSession)
    columns = columns or [c.split()[0] for c in RECORDS.split(", ")]
    schema = ", ".join(c for c in RECORDS.split(", ") if c.split()[0] in columns)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["archive"]:
                store, path = _store(uri)
                with store.open_input_stream(path, compression=None) as stream:
                    held, size = [], 0
                    for member in members(stream):
                        held.append({k: v for k, v in parse(member).items() if k in columns})
                        size += len(member) if "payload" in columns else 200
                        if size >= 8 * CHUNK:
                            yield pd.DataFrame(held, dtype=object)
                            held, size = [], 0
                    if held:
                        yield pd.DataFrame(held, dtype=object)

    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("archive").repartition(n, "archive").mapInPandas(read, schema)


def archive_folder(spark) -> str:
    """A new folder for archives below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{unique_name('warc')}"
