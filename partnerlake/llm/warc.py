"""Web archives in WARC files, and a two-level index to read single captures back.

Captures are written as WARC records, each compressed by itself, so that one can be read from
its place in the file alone. Equal payloads are stored once; the others refer to that record.
The index is sorted by address with the host reversed and cut into compressed blocks. A sparse
directory holds the first key of each block. A lookup searches the directory by halving, reads
the one or few blocks that can hold the key, and then the records."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 1 << 30      # after which a task begins another file
PART_BYTES = 128 << 20       # of records that a task reads
BLOCK_LINES = 3000           # index lines in a block, at least
DIRECTORY_BLOCKS = 1 << 16   # blocks of an index at most; with more captures, blocks grow
KEY_CHARS = 256              # of a block's first key that the directory holds
ENTRY = "key string, archive string, offset long, length long"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder in any store that every executor reaches."""
    uri = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", uri))
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def url_key(url: str | None) -> str:
    """Sort key of an address: host reversed, then the rest, without scheme; '' for null."""
    rest = re.sub(r"^[^/?#]*://", "", url or "")
    host = re.match(r"[^/?#]*", rest)[0]
    return ",".join(reversed(host.lower().split("."))) + ")" + (rest[len(host):] or "/")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(capture: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A WARC record with HTTP headers and, unless it revisits another, the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:capture:{capture}>",
              "WARC-Date": date, "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:capture:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """WARC fields, length of the payload as its server sent it, and the payload kept here."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(data) + packer.flush()


class _Writer:
    """Appends compressed members to files in a folder and tells where each went. Names are new
    for every attempt of a task, so a retried one leaves at most files that nothing refers to."""

    def __init__(self, folder: str, suffix: str):
        (self.store, self.folder), self.suffix, self.out = open_folder(folder), suffix, None

    def add(self, data: bytes) -> tuple[str, int, int]:
        if self.out is None or self.out.tell() >= ARCHIVE_BYTES:
            self.close()
            self.name = f"{uuid.uuid4().hex}{self.suffix}"
            self.out = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        at, packed = self.out.tell(), _gzip(data)
        self.out.write(packed)
        return self.name, at, len(packed)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


class _Reader:
    """Reads members by their place, with the last file kept open."""

    def __init__(self, folder: str):
        (self.store, self.folder), self.name = open_folder(folder), None

    def get(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            self.file, self.name = self.store.open_input_file(f"{self.folder}/{name}"), name
        return zlib.decompress(self.file.read_at(length, offset), wbits=31)


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write a record for every page and return their index entries, unsorted.

    Of equal payloads of at least `least_bytes`, the page with the largest id is stored and the
    others refer to it. A null payload is empty, a null address has no field; repeated rows of
    the largest id are all stored."""
    store, path = open_folder(folder)
    store.create_dir(path)
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    stored = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.col("first"))
    rows = rows.join(stored, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", refers.cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = _Writer(folder, ".warc.gz")
        try:
            for batch in batches:
                yield pd.DataFrame([(url_key(url), *writer.add(make_record(
                    "" if i is None else i, url, bytes(data), to, date)))
                    for i, url, data, to in batch.itertuples(index=False)],
                    columns=["key", "archive", "offset", "length"])
        finally:
            writer.close()
    return rows.mapInPandas(write, ENTRY)


@dataclass(frozen=True)
class CaptureIndex:
    """Archives in a folder with their index blocks, and the directory of the blocks in order."""

    folder: str
    first_keys: list[str]              # cut to KEY_CHARS characters
    blocks: list[tuple[str, int, int]]  # file, offset and length
    size: int                          # bytes of all records

    @classmethod
    def build(cls, entries: DataFrame, folder: str) -> CaptureIndex:
        """Sort stored `entries` into blocks. The directory has at most DIRECTORY_BLOCKS rows
        and one for each sorted part, whatever the number of captures."""
        captures, size = entries.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        lines = max(BLOCK_LINES, captures // DIRECTORY_BLOCKS + 1)

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            writer, waiting, n, part = _Writer(folder, ".cdx.gz"), [], 0, TaskContext.get().partitionId()
            try:
                for batch in chain(batches, [None]):
                    waiting += [] if batch is None else batch.values.tolist()
                    found = []
                    while len(waiting) >= lines or (batch is None and waiting):
                        rows, waiting = waiting[:lines], waiting[lines:]
                        found.append((part, n, rows[0][0][:KEY_CHARS],
                                      *writer.add("\n".join(map(json.dumps, rows)).encode())))
                        n += 1
                    yield pd.DataFrame(found, columns=["part", "n", "first", "file", "offset", "length"])
            finally:
                writer.close()

        order = ["key", "archive", "offset"]
        found = (entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
            pack, "part int, n int, first string, file string, offset long, length long")
            .orderBy("part", "n").collect())
        return cls(folder, [r["first"] for r in found],
                   [(r["file"], r["offset"], r["length"]) for r in found], size)

    def blocks_for(self, key: str) -> range:
        """The blocks that can hold a key: from the last that begins before it."""
        cut = key[:KEY_CHARS]
        return range(max(0, bisect_left(self.first_keys, cut) - 1), bisect_right(self.first_keys, cut))

    def lookup(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Every capture of the given addresses: capture, url, type, refers_to, payload_bytes,
        payload_digest and payload (null for a revisit). Repeated addresses count once."""
        index = self

        def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([(b, k) for k in map(url_key, batch["url"]) for b in index.blocks_for(k)],
                                   columns=["block", "key"])

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            reader, at, rows, keys = _Reader(index.folder), None, [], []
            for batch in batches:
                found = []
                for block, key in batch.itertuples(index=False):
                    if block != at:
                        at = block
                        rows = [json.loads(x) for x in reader.get(*index.blocks[block]).split(b"\n")]
                        keys = [r[0] for r in rows]
                    found += rows[bisect_left(keys, key):bisect_right(keys, key)]
                yield pd.DataFrame(found, columns=["key", "archive", "offset", "length"])

        def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            reader = _Reader(index.folder)
            for batch in batches:
                for start in range(0, len(batch), 256):
                    yield pd.DataFrame([_capture(reader.get(*place)) for place in batch[start:start + 256][
                        ["archive", "offset", "length"]].itertuples(index=False)], columns=CAPTURE)

        wanted = urls.select(F.col(url_col).alias("url")).distinct().mapInPandas(locate, "block int, key string").distinct()
        places = wanted.repartition("block").sortWithinPartitions("block", "key").mapInPandas(search, ENTRY)
        # the places are short, but each stands for a record to read, so their number of parts
        # follows the archives' size
        parts = self.size // PART_BYTES + urls.sparkSession.sparkContext.defaultParallelism
        return (places.repartition(parts, "archive", F.floor(F.col("offset") / (1 << 20)))
                .sortWithinPartitions("archive", "offset").mapInPandas(
                    fetch, "capture string, url string, type string, refers_to string, "
                           "payload_bytes long, payload_digest string, payload binary"))


CAPTURE = ["capture", "url", "type", "refers_to", "payload_bytes", "payload_digest", "payload"]


def _capture(record: bytes) -> tuple:
    fields, size, payload = parse_record(record)
    name = lambda field: fields[field][len("<urn:capture:"):-1] if field in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
    return (name("WARC-Record-ID") or None, fields.get("WARC-Target-URI"), fields["WARC-Type"], name("WARC-Refers-To"),
            size, digest, None if revisit else payload)
