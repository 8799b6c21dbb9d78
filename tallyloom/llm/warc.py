"""WARC archives, written in parts and read back in byte ranges.

Every record is a gzip member of its own, so an archive can be read from the middle.  A reader task
scans its range for the gzip magic, accepts a candidate if its first bytes decode to a WARC header,
and owns the records that start inside the range, reading past its end for the last one.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
REVISIT_BYTES = 100
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
RECORD = "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(record_id: str, uri: str, html: str, refers_to: str | None) -> bytes:
    """One record; a revisit keeps the response's header but not its payload."""
    payload = html.encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', uri)}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per row into new ``.warc.gz`` files in a folder that all executors share.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is the response
    and the others revisit it.  Null pages have an empty payload.  An archive appears under its name
    only when it is complete, and a repeated task replaces what its first attempt wrote.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.coalesce(F.col(url), F.lit("")).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    # Small pages are no copies; their keys meet no digest and spread them evenly over the tasks.
    small = F.octet_length("html") < REVISIT_BYTES
    rows = rows.withColumn("digest", F.when(small, F.xxhash64("id", "url", "html").cast("string")).otherwise(F.sha2("html", 256)))
    copied = rows.where(~small).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    told = rows.join(copied.drop("n"), "digest", "left")
    refers_to = F.when(F.col("first") != F.col("id"), F.col("first")).cast("string")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, count = f"{root}/part-{TaskContext.get().partitionId():05d}.warc.gz", 0
        draft = f"{name}.{uuid.uuid4().hex}.draft"
        with store.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                    out.write(_record(*row))
                    count += 1
        store.move(draft, name)
        yield pa.RecordBatch.from_pydict({"records": pa.array([count], pa.int64())})

    records = told.select(F.coalesce(F.col("id").cast("string"), F.lit("")), "url", "html", refers_to)
    records.mapInArrow(write, "records long").agg(F.sum("records")).collect()


def _starts(data: bytes, begin: int, end: int) -> Iterator[int]:
    at = data.find(MAGIC, begin, end + len(MAGIC) - 1)
    while at >= 0:
        yield at
        at = data.find(MAGIC, at + 1, end + len(MAGIC) - 1)


def _is_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 8).startswith(b"WARC/")
    except zlib.error:
        return False


class Members:
    """Gzip members of a file that start in a byte range."""

    def __init__(self, file: pa.NativeFile, begin: int, end: int):
        self.file, self.at, self.end, self.data = file, begin, end, b""
        file.seek(begin)

    def _more(self) -> bool:
        new = self.file.read(READ_BYTES)
        self.data += new
        return bool(new)

    def __iter__(self) -> Iterator[bytes]:
        while self.at < self.end:
            if len(self.data) < 512 and self._more():
                continue
            start = next((x for x in _starts(self.data, 0, min(len(self.data), self.end - self.at)) if self._valid(x)), None)
            if start is None:
                drop = max(1, len(self.data) - len(MAGIC) + 1)  # a magic may lie across two reads
                self.at, self.data = self.at + drop, self.data[drop:]
                if not self._more():
                    return
                continue
            unpacker, parts, rest = zlib.decompressobj(31), [], self.data[start:]
            size = len(rest)
            while True:
                parts.append(unpacker.decompress(rest))
                if unpacker.eof:
                    break
                rest = self.file.read(READ_BYTES)
                size += len(rest)
                if not rest:
                    raise ValueError("an archive ends inside a record")
            self.data = unpacker.unused_data
            self.at += start + size - len(self.data)
            yield b"".join(parts)

    def _valid(self, start: int) -> bool:
        while len(self.data) - start < 512 and self._more():
            pass
        return _is_record(self.data[start : start + 512])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """WARC fields (names in lower case), HTTP header and payload of a record.

    Records without an HTTP message, such as ``warcinfo``, have an empty header and their whole block
    as payload.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    block = rest[: int(size)] if size.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    if fields.get("content-type", "").lower().startswith("application/http") or block.startswith(b"HTTP/"):
        http, _, payload = block.partition(b"\r\n\r\n")
        return fields, http, payload
    return fields, b"", block


def _described(record: bytes) -> tuple:
    fields, http, payload = parse_record(record)

    def name(field: str) -> str | None:
        value = fields.get(field)
        return value if value is None else value.removeprefix("<").removesuffix(">").removeprefix("urn:page:")

    kind = fields.get("warc-type", "").lower() or None
    if kind == "revisit":
        told = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", http)
        size, digest = int(told[1]) if told else None, fields.get("warc-payload-digest")
        digest, content = digest and digest.removeprefix("sha256:"), None
    else:
        size, digest, content = len(payload), hashlib.sha256(payload).hexdigest(), payload
    return name("warc-record-id"), name("warc-target-uri"), kind, name("warc-refers-to"), size, digest, content


def read_warc(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """One row per record of the ``.warc.gz`` files of a folder, read in ranges of ``split_bytes``.

    Columns: ``record_id``, ``target_uri``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, on request, ``payload``, which is null for revisits.  Size and digest
    are those of the full payload; a revisit has them from its header, where another digest than
    SHA-256 keeps its name, as in ``sha1:...``.  Records of any type are read, also from archives that
    others wrote, and what a record does not tell is null.  An empty folder gives no rows.
    """
    store, root = fs.FileSystem.from_uri(folder)
    files = [x for x in store.get_file_info(fs.FileSelector(root, allow_not_found=True)) if x.path.endswith(".warc.gz")]
    listed = spark.createDataFrame([(x.path, x.size) for x in files], "path string, size long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = listed.select("path", "size", starts.alias("begin")).repartition(max(1, sum(-(-x.size // split_bytes) for x in files)))
    schema = RECORD + ", payload binary" * payloads
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string()] + [pa.binary()] * payloads

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)

        for ranges in batches:
            for path, size, begin in zip(*[column.to_pylist() for column in ranges.columns], strict=True):
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for record in Members(file, begin, min(begin + split_bytes, size)):
                        rows.append(_described(record))
                        held += len(record) if payloads else 512
                        if held > READ_BYTES * 8:
                            yield batch(rows)
                            rows, held = [], 0
                    yield batch(rows)

    return ranges.mapInArrow(read, schema)
