"""WARC archives with an index: every record is written with its place in its file, and readers fetch only the
byte ranges of the records they want."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likecast.llm.words import text_bytes

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("page_id long, url string, digest string, record_type string, refers_to long, file string, offset long, "
         "length long")
RECORDS = "page_id long, record_type string, refers_to long, digest string, payload_bytes long, payload binary"
GAP, RANGE = 64 << 10, 8 << 20


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member of its own. A revisit keeps the response's HTTP header but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~-._' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def _parse(member: bytes) -> tuple:
    """(page_id, record_type, refers_to, digest, payload_bytes, payload) of one record."""
    head, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2])
    if not revisit and payload_digest(payload) != fields["WARC-Payload-Digest"][5:]:
        raise ValueError(f"the payload of page {page('WARC-Record-ID')} does not match its digest")
    return (page("WARC-Record-ID"), fields["WARC-Type"], page("WARC-Refers-To"), fields["WARC-Payload-Digest"][5:], size,
            None if revisit else payload)


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page below ``folder`` and return the written index.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the smallest key is a response
    and the others are revisits of it. Null payloads are empty, a null URL leaves its header out, and pages with a
    null key are skipped, as nothing could refer to them. A repeated key keeps a record for each of its rows.

    Every task writes its own file under a new name and lists its records in the index, which is written as a table.
    A task that runs again writes another file; files that no index row names are never read. ``folder`` must be
    shared by all executors, and be a local path or a URI that pyarrow can open.
    """
    rows = pages.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                                                      text_bytes(payload).alias("payload")).withColumn("sum", F.sha1("payload"))
    sums = rows.select("key", "sum", F.length("payload").alias("size"))
    copies = (sums.where(F.col("size") >= revisit_bytes).groupBy("sum").agg(F.min("key").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("sum", "first"))
    revisits = sums.join(copies, "sum").where("key != first").select("key", "sum", "first").distinct()

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for frame in frames:
                listed = []
                for page_id, link, content, first in frame.itertuples(index=False):
                    first = None if first is None else int(first)
                    digest = payload_digest(content)
                    record = _record(page_id, link, content, digest, first, date)
                    out.write(record)
                    listed.append((page_id, link, digest, "response" if first is None else "revisit", first, name, offset,
                                   len(record)))
                    offset += len(record)
                frame = pd.DataFrame(listed, columns=[c.split()[0] for c in INDEX.split(", ")])
                yield frame.astype({"refers_to": "Int64"})

    index = rows.join(revisits, ["key", "sum"], "left").select("key", "url", "payload", F.col("first").cast("string")).mapInPandas(write, INDEX)
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _ranges(rows: Iterable[tuple]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Merge sorted (file, offset, length) rows into ranges of up to RANGE bytes with gaps of up to GAP."""
    file, start, stop, parts = None, 0, 0, []
    for name, offset, length in rows:
        if parts and (name != file or offset > stop + GAP or offset + length > start + RANGE):
            yield file, start, stop, parts
            parts = []
        if not parts:
            file, start = name, offset
        stop = offset + length
        parts.append((offset, length))
    if parts:
        yield file, start, stop, parts


def read_records(selected: DataFrame, folder: str, task_bytes: int = 64 << 20) -> DataFrame:
    """The records that the index rows ``selected`` name, read from their byte ranges.

    Index rows are sorted by file and offset; neighbours are fetched in one read. Each task fetches about
    ``task_bytes``, however short the index itself is. Responses are checked against their digest. A revisit has no
    payload of its own, but the size of the payload it refers to. No index rows give no records.
    """
    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        for file, start, stop, parts in _ranges(rows):
            with store.open_input_file(f"{path}/{file}") as source:
                data = source.read_at(stop - start, start)
            found = [_parse(data[at - start:at - start + length]) for at, length in parts]
            yield pd.DataFrame(found, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype({"refers_to": "Int64"})

    places = selected.select("file", "offset", "length")
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // task_bytes
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInPandas(fetch, RECORDS)
