"""WARC archives as a Spark data source.

Writing makes one or more archives in each task and lists them in a manifest
once all tasks are done, so archives of lost or repeated tasks never count.

Reading plans one partition for each archive. Filters on columns that come
from a record's header are applied as soon as the header is parsed. Archives
written here store each payload compressed behind its length, so a record that
is not wanted, or whose payload isn't, is skipped without being read or unpacked.

Archives of other tools can be read as well: all files of a folder and its
subfolders that end in .warc or .warc.gz, or one such file. If they are
compressed as a whole or by record, they have to be unpacked to find the next
record. The payload of an HTTP record is its body as it was sent, without the
HTTP header; that of any other record is its whole block.

Options: path; payload (default true): whether to return payloads; check
(default as payload): whether to read them and compare their length and digest
with the header. What can't be compared isn't: revisits, which store no payload,
records without a SHA-1 digest, and bodies that were cut short or sent in chunks,
of which tools take the digest in different ways.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

#: Bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 27
#: Rows, and bytes of payloads, after which a task hands over what it has read.
ROWS_AT_ONCE, BYTES_AT_ONCE = 500, 1 << 25
MANIFEST = "manifest-"
#: How names of archives written here begin. They count only if a manifest lists them.
OWN = "pitchside-"
#: Says that a revisit has the same payload as the record that it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Column, its type and its header field. The last two are extension fields.
FIELDS = {
    "record_id": ("string", "WARC-Record-ID"),
    "record_type": ("string", "WARC-Type"),
    "target_uri": ("string", "WARC-Target-URI"),
    "payload_digest": ("string", "WARC-Payload-Digest"),
    "refers_to": ("string", "WARC-Refers-To"),
    "payload_bytes": ("long", "X-Payload-Length"),
}
SCHEMA = ", ".join(f"{name} {kind}" for name, (kind, _) in FIELDS.items()) + ", payload binary"


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@dataclass
class Written(WriterCommitMessage):
    archives: list[str]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def plain_digest(told: str | None) -> str | None:
    """A SHA-1 digest as bare upper-case base32, whether it has a label or is
    written in hex digits. Digests of other kinds stay as they are."""
    label, _, value = (told or "").rpartition(":")
    if label.lower() not in ("", "sha1"):
        return told
    if len(value) == 40:
        return base64.b32encode(bytes.fromhex(value)).decode()
    return value.upper() or None


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Header fields by lower-case name. A line that begins with a space goes on with the field before it."""
    found: dict[str, str] = {}
    name = ""
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            found[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        found[name] = value.strip()
    return found


def _header(archive: io.BufferedIOBase, size: int | None = None) -> tuple[list[bytes], int]:
    """The lines up to the next empty one, within size bytes, and the bytes read."""
    lines, used = [], 0
    while size is None or used < size:
        line = archive.readline() if size is None else archive.readline(size - used)
        used += len(line)
        if not line.strip():
            break
        lines.append(line)
    return lines, used


def record(row: dict) -> bytes:
    """One WARC record. A revisit tells its payload's digest and length, and leaves it out."""
    payload = row["payload"] or b""
    row = row | {"payload_digest": digest(payload), "payload_bytes": len(payload)}
    block = zlib.compress(payload, wbits=31) if row["record_type"] != "revisit" else b""
    lines = ["WARC/1.1"]
    for name, (_, field) in FIELDS.items():
        if row[name] is not None:
            value = str(row[name]).replace("\r", "%0D").replace("\n", "%0A")
            lines.append(f"{field}: {'sha1:' if name == 'payload_digest' else ''}{value}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/gzip", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = _folder(self.path)
        files.create_dir(folder, recursive=True)
        archives, out = [], None
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if out is None or out.tell() > ARCHIVE_BYTES:
                        if out:
                            out.close()
                        archives.append(f"{OWN}{uuid.uuid4().hex}.warc")
                        out = files.open_output_stream(f"{folder}/{archives[-1]}")
                    out.write(record(row))
        finally:
            if out:
                out.close()
        return Written(archives)

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = _folder(self.path)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([name for m in messages if m for name in m.archives]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Archives that no manifest names are never read, so nothing has to go."""


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool, check: bool) -> None:
        self.path, self.payload, self.check = path, payload, check or payload
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                self.wanted.append((f.attribute[0], frozenset(f.value if isinstance(f, In) else [f.value])))
            else:
                yield f

    def partitions(self) -> list[Archive]:
        files, folder = _folder(self.path)
        if files.get_file_info(folder).type == fs.FileType.File:
            return [Archive(folder)]
        found = files.get_file_info(fs.FileSelector(folder, recursive=True))
        listed: set[str] = set()
        for file in found:
            if file.base_name.startswith(MANIFEST):
                with files.open_input_stream(file.path) as lines:
                    listed.update(json.loads(lines.read()))
        if lost := listed.difference(file.base_name for file in found):
            raise FileNotFoundError(f"archives are missing from {self.path}: {sorted(lost)[:3]}")
        return [Archive(path) for path in sorted(
            file.path for file in found if file.base_name.endswith((".warc", ".warc.gz"))
            and (file.base_name in listed or not file.base_name.startswith(OWN)))]

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if not isinstance(partition, Archive):
            return
        files, _ = _folder(self.path)
        rows: list[dict] = []
        held = 0
        with io.BufferedReader(files.open_input_file(partition.path), 1 << 16) as file:
            packed = file.peek(2)[:2] == b"\x1f\x8b"
            for row in self._records(gzip.GzipFile(fileobj=file) if packed else file):
                rows.append(row)
                held += len(row["payload"] or b"")
                if len(rows) == ROWS_AT_ONCE or held > BYTES_AT_ONCE:
                    yield self._batch(rows)
                    rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _records(self, archive: io.BufferedIOBase) -> Iterator[dict]:
        while line := archive.readline():
            if not line.strip():  # between records
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record begins with {line[:40]!r}")
            told = _fields(_header(archive)[0])
            left = int(told["content-length"])
            row = {name: told.get(field.lower()) for name, (_, field) in FIELDS.items()}
            row["payload_digest"] = plain_digest(row["payload_digest"])
            row["payload"] = None
            own, revisit = row["payload_bytes"] is not None, row["record_type"] == "revisit"
            comparable = "warc-truncated" not in told
            if own:
                row["payload_bytes"] = int(row["payload_bytes"])
            elif not revisit:
                if told.get("content-type", "").lower().startswith("application/http"):
                    lines, used = _header(archive, left)
                    left -= used
                    comparable &= "transfer-encoding" not in _fields(lines)
                row["payload_bytes"] = left
            wanted = all(row[name] in values for name, values in self.wanted)
            if wanted and self.check and not revisit:
                payload = archive.read(left)
                if own:
                    payload = zlib.decompress(payload, wbits=31)
                known = comparable and row["payload_digest"] and ":" not in row["payload_digest"]
                if len(payload) != row["payload_bytes"] or known and digest(payload) != row["payload_digest"]:
                    raise ValueError(f"record {row['record_id']} is damaged")
                if self.payload:
                    row["payload"] = payload
            else:
                archive.seek(left, io.SEEK_CUR)
            if wanted:
                yield row

    @staticmethod
    def _batch(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"string": pa.string(), "long": pa.int64()}
        shape = [(name, kinds[kind]) for name, (kind, _) in FIELDS.items()]
        return pa.RecordBatch.from_pylist(rows, pa.schema([*shape, ("payload", pa.binary())]))


class WarcSource(DataSource):
    """Format `warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        payload, check = (self.options.get(name, default).lower() == "true" for name, default in (("payload", "true"), ("check", "false")))
        return WarcReader(self.options["path"], payload, check)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives can only be appended")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make format `warc` known to the session, with filters pushed into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0, id_column: str = "page_id",
                uri_column: str = "url", payload_column: str = "html") -> None:
    """Archive each row of pages as one record.

    Of records with equal payloads of `least_bytes` or more, the one with the
    largest id is the response, and the others are revisits that refer to it.
    All other records are responses, as are rows without an id. A null payload
    is empty. Ids should be unique; equal rows are archived alike. Other columns
    are ignored.
    """
    register(pages.sparkSession)
    rows = pages.select(F.col(id_column).alias("id"), F.col(uri_column).alias("target_uri"),
                        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"))
    # Only ids and digests are compared; the payloads are shuffled once, by id.
    digests = rows.where(F.octet_length("payload") >= least_bytes).select("id", F.sha1("payload").alias("same"))
    shown = digests.groupBy("same").agg(F.max("id").alias("shown"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(shown, "same").where("id < shown").select("id", "same", "shown").distinct()

    def name(column: str):
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    (rows.withColumn("same", F.sha1("payload")).join(revisits, ["id", "same"], "left")
     .select(name("id").alias("record_id"), F.when(F.col("shown").isNull(), "response").otherwise("revisit").alias("record_type"),
             "target_uri", name("shown").alias("refers_to"), "payload")
     .write.format("warc").mode("append").save(path))


def read_archives(spark: SparkSession, path: str, payload: bool = True, check: bool = False) -> DataFrame:
    """The records of all archives under path; without payload, that column is null.

    payload_bytes is null for revisits that don't tell it. Equal records all count.
    A damaged payload is an error, if payloads are returned or check is set.
    """
    register(spark)
    return spark.read.format("warc").option("payload", str(payload)).option("check", str(check)).load(path)
