"""Web archives (WARC): written from tables and read back in parallel.

Every record is a gzip member of its own, so a task can start anywhere in a file:
it looks for the next member, makes sure that a record begins there, and reads on
until the first record that starts beyond its range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.storage import keyed, stored

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
#: Beyond this number of ranges, tasks read several.
MOST_TASKS = 20_000
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arrow_uri(uri: str) -> str:
    """Arrow's name for a place that Spark calls ``s3a://``."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, payload_digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has no payload but states the size and digest of the one it stands for."""
    revisit = payload is None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (payload or b"")
    head = ["WARC/1.0", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_uri(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\x9f  ]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    head.append(f"WARC-Payload-Digest: sha1:{payload_digest}")
    if revisit:
        head += [f"WARC-Refers-To: {_uri(refers_to)}", f"WARC-Profile: {REVISIT}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parsed(data: bytes) -> tuple:
    """The columns of ``RECORDS`` from one record; the digest is taken from the payload itself if there is one."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload), digest(payload)) != (size, stated):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not hold the payload that it states")
    return (
        _page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
        _page_id(fields.get("WARC-Refers-To")), None if revisit else payload, size, stated,
    )


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` under ``folder``; return the files' ``path`` and ``bytes``.

    Of pages with equal html of at least ``min_bytes``, the one with the largest
    id is stored and the others refer to it; of several rows with that id, one is
    stored.  A null html counts as empty, and extra columns are ignored.
    ``folder`` is a URI or path that all machines reach.  Only the files that are
    returned count: a task that was repeated may have left another one.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    own = keyed(pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html")), "row")
    sized = own.withColumns({"sha": F.sha1("html"), "size": F.octet_length("html").cast("bigint")})
    groups = sized.where(F.col("size") >= min_bytes).groupBy("sha").agg(F.max(F.struct("page_id", "row")).alias("latest"), F.count("*").alias("n"))
    repeated = stored(groups.where("n > 1").select(F.col("sha").alias("repeated"), "latest.page_id", "latest.row").toDF("repeated", "latest", "kept"), "repeated")
    revisit = F.coalesce(F.col("kept") != F.col("row"), F.lit(False))
    linked = sized.join(repeated, (F.col("sha") == F.col("repeated")) & (F.col("size") >= min_bytes), "left")
    rows = linked.select("page_id", "url", F.when(~revisit, F.col("html")).alias("html"), "sha", "size", F.when(revisit, F.col("latest")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, base = fs.FileSystem.from_uri(arrow_uri(folder))
        store.create_dir(base, recursive=True)
        path = f"{base}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        size = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page_id, url, payload, sha, length, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    stated = base64.b32encode(bytes.fromhex(sha)).decode()
                    size += out.write(gzip.compress(record(page_id, url, payload, length, stated, refers_to, date), 6, mtime=0))
        yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    return stored(rows.mapInArrow(write, "path string, bytes bigint").where("bytes > 0"), "archives")


def members(source: pa.NativeFile, start: int, end: int, size: int) -> Iterator[bytes]:
    """The records that start in the byte range from ``start`` to ``end``.

    A place with gzip's magic bytes counts if a record's header can be decoded
    there and the member ends where the next one, or the file's end, is.
    """

    def decoded(at: int) -> tuple[bytes, int] | None:
        """The member at a place and where it ends, or nothing if it isn't a record."""
        reader, parts, place = zlib.decompressobj(31), [], at
        while not reader.eof:
            source.seek(place)
            if not (block := source.read(BLOCK if parts else 1 << 14)):
                return None
            place += len(block)
            try:
                parts.append(reader.decompress(block))
            except zlib.error:
                return None
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return None
        stop = place - len(reader.unused_data)
        source.seek(stop)
        return (b"".join(parts), stop) if stop == size or source.read(3) == MAGIC else None

    at = start
    while at < end:
        if found := decoded(at):
            yield found[0]
            at = found[1]
            continue
        at += 1
        while at < end:  # look for the next magic bytes, which may straddle two blocks
            source.seek(at)
            block = source.read(BLOCK)
            place = block.find(MAGIC)
            if place >= 0 or len(block) < 3:
                at += place if place >= 0 else len(block) + 3
                break
            at += len(block) - 2


def read_archives(files: DataFrame, scheme: str = "file:///", range_bytes: int = 16 << 20) -> DataFrame:
    """The records of the archives in ``files(path, bytes)``, one row each.

    ``scheme`` is a URI of the store that holds them.  Files are cut into ranges
    of ``range_bytes``, whatever records lie there.
    """
    ranges = files.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(range_bytes).cast("bigint"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(arrow_uri(scheme))
        names = [c.split()[0] for c in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(path) as source:
                    rows, held = [], 0
                    for data in members(source, start, min(start + range_bytes, size), size):
                        rows.append(parsed(data))
                        held += len(data)
                        if held > BLOCK << 3:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    tasks = ranges.count()  # a number that is given keeps small ranges from being read by one task
    return ranges.repartition(max(1, min(tasks, MOST_TASKS)), "path", "start").mapInArrow(read, RECORDS)
