"""Web archives with a two-level capture index.

Pages are written as WARC records, one gzip member each, so that a record can
be read alone.  The index has a line per capture, sorted by a key that starts
with the reversed host name, in compressed blocks.  A sparse directory holds
the first key of every block: a lookup searches the directory, reads one block
and then just the record's bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import new_run_dir, reliable_checkpoint
from fleetscope.operators.joins import join_bounded
from fleetscope.sources.tables import read_input

#: Equal payloads shorter than this are stored again.
SMALLEST_SHARED = 100
#: An archive file is closed beyond this size.
ARCHIVE_BYTES = 256 * 2 ** 20
#: Index lines in a block.  Blocks grow with the index, so that the directory
#: never has more than so many entries and fits in every task.
BLOCK_LINES, DIRECTORY_ENTRIES = 3_000, 100_000
RECORD_ID = "urn:page:"

CAPTURES = "key string, archive string, offset bigint, length bigint"
RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint")


def url_key(url: str | None) -> str:
    """``com,example,www)/path?query`` of an http address; the text itself if it is none."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return quote(url, safe="/:?&=%,)")
    return quote(f"{host}){parts.path or '/'}" + f"?{parts.query}" * bool(parts.query), safe="/:?&=%,)")


def _capture_key(url: str | None, page_id: int | None) -> str:
    return f"{url_key(url)} {'-' if page_id is None else f'{page_id:020d}'}"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record, which leaves the payload out."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
            "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{RECORD_ID}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORDS``; size and digest of a payload that is present come from its bytes."""
    def fields(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])

    def page(record_id: str | None) -> int | None:
        number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
        return int(number) if number else None

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    whole = warc["WARC-Type"] == "response"
    return {"page_id": page(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"),
            "payload_bytes": len(payload) if whole else int(fields(http)["Content-Length"]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if whole
            else warc["WARC-Payload-Digest"].removeprefix("sha256:"),
            "record_type": warc["WARC-Type"], "refers_to": page(warc.get("WARC-Refers-To"))}


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id, url, html`` as WARC files below ``folder``; returns the captures.

    Of equal payloads of at least 100 bytes the page with the smallest id is
    stored and the others refer to it.  Files that a lost task leaves behind
    are in no capture.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", body.alias("html"),
                         F.sha2(body, 256).alias("digest"))
    shared = (pages.where((F.octet_length("html") >= SMALLEST_SHARED) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    records = join_bounded(pages, shared, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") != F.col("first"), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        name, file = "", None
        for batch in batches:
            captures = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if file is None or file.tell() > ARCHIVE_BYTES:
                    if file:
                        file.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file = store.open_output_stream(f"{root}/{name}", compression=None)
                record = warc_record(page_id, url, html.encode(), digest, refers_to, date)
                start = file.tell()
                file.write(gzip.compress(record, 6, mtime=0))
                captures.append((_capture_key(url, page_id), name, start, file.tell() - start))
            if captures:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*captures)],
                                                 ["key", "archive", "offset", "length"])
        if file:
            file.close()

    return reliable_checkpoint(records.mapInArrow(write, CAPTURES))


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, int, int]]:
    """Write the sorted index blocks; returns the directory: first key, file, offset, length."""
    lines = max(BLOCK_LINES, -(-2 * captures.count() // DIRECTORY_ENTRIES))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        name, file, held, entries = f"{uuid.uuid4().hex}.idx.gz", None, [], []

        def close_block(block: list[str]) -> None:
            start = file.tell()
            file.write(gzip.compress("\n".join(block).encode(), 6, mtime=0))
            entries.append((block[0].split("\t", 1)[0], name, start, file.tell() - start))

        for batch in batches:
            file = file or store.open_output_stream(f"{root}/{name}", compression=None)
            held += ["\t".join(map(str, row)) for row in zip(*(c.to_pylist() for c in batch.columns))]
            while len(held) >= lines:
                close_block(held[:lines])
                del held[:lines]
        if held:
            close_block(held)
        if file:
            file.close()
        if entries:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)],
                                             ["key", "file", "offset", "length"])

    order = ["key", "archive", "offset"]
    directory = (captures.repartitionByRange(*order).sortWithinPartitions(*order)
                 .select("key", "archive", "offset", "length")
                 .mapInArrow(write, "key string, file string, offset bigint, length bigint"))
    return sorted(tuple(row) for row in directory.collect())


def find_captures(wanted: DataFrame, directory: list[tuple[str, str, int, int]], folder: str) -> DataFrame:
    """Captures of each distinct ``key`` in ``wanted``; keys that are in no archive have none."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        firsts = [entry[0] for entry in directory]
        block, lines, keys = -1, [], []
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                # Captures with equal keys may begin in the block before.
                for at in range(max(bisect_left(firsts, key) - 1, 0), bisect_right(firsts, key)):
                    if at != block:
                        _, name, start, length = directory[at]
                        with store.open_input_file(f"{root}/{name}") as file:
                            text = gzip.decompress(file.read_at(length, start)).decode()
                        block, lines = at, text.split("\n")
                        keys = [line.split("\t", 1)[0] for line in lines]
                    for line in lines[bisect_left(keys, key):bisect_right(keys, key)]:
                        key_, archive, offset, size = line.split("\t")
                        found.append((key_, archive, int(offset), int(size)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                                 ["key", "archive", "offset", "length"])

    keys = wanted.select("key").distinct()
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(search, CAPTURES)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the record of each capture, file by file in the order of the bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            records = []
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    if file:
                        file.close()
                    name, file = archive, store.open_input_file(f"{root}/{archive}")
                records.append(parse_record(gzip.decompress(file.read_at(length, offset))))
            if records:
                yield pa.RecordBatch.from_pylist(records, schema=RECORD_SCHEMA)
        if file:
            file.close()

    order = ["archive", "offset"]
    return (captures.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("archive", "offset", "length").mapInArrow(read, RECORDS))


RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64())])


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages``, index the archives and read every page back through the index.

    Null html is an empty payload.  Pages without an address or an id are
    archived too.  Rows repeated under one id each have a record.  An empty
    table writes no file and gives an empty result.
    """
    captures = write_archives(pages, folder)
    directory = write_index(captures, folder)
    return read_records(find_captures(captures, directory, folder), folder)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of ``pages`` hold for each page."""
    pages = read_input(spark, tables_dir, "pages")
    return archive_pages(pages, new_run_dir(spark, "web-archive")).drop("url")
