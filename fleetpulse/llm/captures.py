"""Web archives (WARC) of pages, with a two-level index from URL to record.

The first level is the list of captures, sorted by URL key (host reversed, so a site's pages
lie together), in compressed blocks. The second is a sparse directory with the first key of
each block. A capture is found by binary search in the directory, one range read of a block,
and one range read of the record.
"""

from __future__ import annotations

import gzip
import json
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from hashlib import sha1
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored

#: Payloads of fewer bytes are always stored in full.
MIN_REVISIT_BYTES = 1000
BLOCK_LINES = 1000
_PLACE = "url_key string, page_id long, archive string, offset long, length long"


def url_key(url: Column) -> Column:
    """`http://www.example.com/a?b#c` as `com,example,www)/a?b`; a null URL has the key `)`."""
    url = F.regexp_replace(F.coalesce(url, F.lit("")), "#.*$", "")
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?([^/:?]*)", 1))
    path = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all machines share, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def record(page: dict, date: str) -> bytes:
    """One archive record, its payload left out where another record has the same."""
    payload = page["payload"]
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), page["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Archive headers, HTTP headers and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = lambda part: dict(x.split(": ", 1) for x in part.decode().split("\r\n")[1:])
    headers = fields(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def write_archives(pages: DataFrame, folder: str, min_revisit: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Writes `pages` (page_id, url, html) into archives under `folder`, one per task.

    Of pages with equal payloads of at least `min_revisit` bytes, the one with the largest id is
    stored in full and the others refer to it. A null html is an empty payload. Repeated rows
    are stored as often as they come. Returns where every record lies, and is written once: a
    task that runs again writes a new archive, and only what finished tasks report counts.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), url_key(F.col("url")).alias("url_key"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    first = (
        pages.where(F.octet_length("payload") >= min_revisit)
        .groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    )
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    decided = pages.join(first, "digest", "left").select("page_id", "url", "url_key", "payload", "digest", refers_to)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name, out, at = f"pages-{TaskContext.get().partitionId():05d}-{uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                data = gzip.compress(record(page, date), 4, mtime=0)
                out.write(data)
                rows.append((page["url_key"], page["page_id"], name, at, len(data)))
                at += len(data)
            yield _places(rows)
        if out:
            out.close()

    _make(folder)
    return stored(decided.mapInArrow(run, _PLACE), "captures")


def _make(folder: str) -> None:
    store, path = _store(folder)
    store.create_dir(path, recursive=True)


def _places(rows: list[tuple]) -> pa.RecordBatch:
    types = {"url_key": pa.string(), "page_id": pa.int64(), "archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))


def _order(key: str, page_id: int | None) -> tuple[bytes, int]:
    """Sorts as Spark does: by bytes, nulls first."""
    return key.encode(), -(1 << 63) if page_id is None else page_id


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> list[tuple]:
    """Writes the index of `captures` under `folder`; returns each file's first key and directory.

    Every file holds one range of keys: sorted captures in compressed blocks, then the directory
    of these blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name, out, at, directory, lines = f"index-{uuid4().hex}.gz", None, 0, [], []

        def flush() -> None:
            nonlocal out, at, lines
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            data = zlib.compress(json.dumps(lines).encode())
            out.write(data)
            directory.append((*lines[0][:2], at, len(data)))
            at, lines = at + len(data), []

        for batch in batches:
            for line in zip(*(batch[c].to_pylist() for c in batch.schema.names), strict=True):
                lines.append(line)
                if len(lines) == block_lines:
                    flush()
        if lines:
            flush()
        if directory:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
            out.close()
            yield _places([(*directory[0][:2], name, at, len(data))])

    sorted_captures = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    files = stored(sorted_captures.mapInArrow(run, _PLACE), "index-files").collect()
    return sorted((tuple(f) for f in files), key=lambda f: _order(*f[:2]))


def read_captures(wanted: DataFrame, folder: str, index: list[tuple]) -> DataFrame:
    """Records of the `wanted` captures (url, page_id), found through the index under `folder`.

    Returns `page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to`, a row
    for each record; nothing for captures that aren't there. A revisit has no payload of its own
    (null), but the size and digest of the one it refers to.
    """
    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = [x.split()[0] for x in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        opened = lru_cache(maxsize=64)(lambda name: store.open_input_file(f"{path}/{name}"))
        read = lambda name, at, size: opened(name).read_at(size, at)
        listed = lru_cache(maxsize=4)(lambda name, at, size: json.loads(zlib.decompress(read(name, at, size))))
        starts = [_order(*f[:2]) for f in index]

        def found(key: str, page_id: int | None) -> Iterator[tuple]:
            at = _order(key, page_id)
            # Equal keys may begin in an earlier file or block than the last that starts with them.
            for f in range(max(0, bisect_right(starts, (at[0], at[1] - 1)) - 1), bisect_right(starts, at)):
                name, *where = index[f][2:]
                directory = listed(name, *where)
                firsts = [_order(*b[:2]) for b in directory]
                for b in range(max(0, bisect_right(firsts, (at[0], at[1] - 1)) - 1), bisect_right(firsts, at)):
                    yield from (x[2:] for x in listed(name, *directory[b][2:]) if _order(*x[:2]) == at)

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for key, page_id in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True):
                    for place in found(key, page_id):
                        headers, http, payload = parse_record(gzip.decompress(read(*place)))
                        revisit = headers["WARC-Type"] == "revisit"
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if not revisit and sha1(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record of page {page_id} in {place[0]}")
                        refers_to = int(headers["WARC-Refers-To"][10:-1]) if revisit else None
                        rows.append((page_id, headers["WARC-Target-URI"], None if revisit else payload, int(http["Content-Length"]), digest, headers["WARC-Type"], refers_to))
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    keys = wanted.select(url_key(F.col("url")).alias("url_key"), F.col("page_id").cast("long").alias("page_id")).distinct()
    return keys.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInArrow(run, schema)
