"""Web archive files (WARC 1.1) as a Spark data source, read and written.

Every record is a gzip member of its own.  The writer lists the files of
successful tasks in a manifest, so parts of failed or repeated attempts are
never read, and keeps beside each file where its records start.  The reader plans
one partition for each file and parses headers first.  Payloads that a filter
rules out, or that nobody asked for, are not even unpacked; in archives from
elsewhere, which have no list of starts, they are passed over.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import IO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)

from surveyframe.session import shared_dir

# Columns of a record and the header field that each one holds.
FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{name} string" for name in FIELDS) + ", payload_bytes long, payload binary"
ARROW = pa.schema([(name, pa.string()) for name in FIELDS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
BATCH_BYTES = 8 << 20
# What is added to an archive's name for the file that says where its records start and end.
EDGES = ".edges"


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


def full_path(spark: SparkSession, folder: str) -> str:
    """A new folder as a URI that names its file system.

    A path alone means the cluster's file system to Spark, and a machine's own
    disk to Python, so Spark says where it puts a first file.
    """
    spark.range(1).write.parquet(f"{folder}/place")
    return spark.read.parquet(f"{folder}/place").inputFiles()[0].rsplit("/place/", 1)[0]


def digest_text(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(row: dict, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP header, with the payload's length, and not the payload."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"] or date,
        "WARC-Target-URI": row["target_uri"], "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": SAME_PAYLOAD if revisit else None, "WARC-Payload-Digest": f"sha1:{digest_text(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {re.sub(r'[\x00-\x20]', lambda m: quote(m[0]), v) if k != 'Content-Type' else v}\r\n"
                   for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 4, mtime=0)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        where, root = located(self.path)
        where.create_dir(root, recursive=True)
        files: list[str] = []
        out, edges = None, [0]

        def close() -> None:
            if out is not None:
                out.close()
                with where.open_output_stream(f"{root}/{files[-1]}{EDGES}", compression=None) as index:
                    index.write(np.array(edges, "<i8").tobytes())

        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None or edges[-1] >= FILE_BYTES:
                    close()
                    files.append(f"records-{uuid.uuid4().hex}.warc.gz")
                    out, edges = where.open_output_stream(f"{root}/{files[-1]}", compression=None), [0]
                record = record_bytes({name: batch[name][i].as_py() for name in batch.schema.names}, self.date)
                out.write(record)
                edges.append(edges[-1] + len(record))
        close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        where, root = located(self.path)
        where.create_dir(root, recursive=True)
        with where.open_output_stream(f"{root}/manifest-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([name for m in messages if m for name in m.files]).encode())


@dataclass
class WarcFile(InputPartition):
    path: str


def parse_fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def read_head(stream) -> list[bytes]:
    """Lines up to the next empty one."""
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    return lines


class WarcReader(DataSourceReader):
    """Options: ``path``; ``payload`` = false leaves every payload undecoded."""

    def __init__(self, path: str, payload: bool):
        self.path = path
        self.payload = payload
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and membership tests of header columns; Spark keeps the rest."""
        for test in filters:
            if isinstance(test, EqualTo | In) and len(test.attribute) == 1 and test.attribute[0] in FIELDS:
                values = [test.value] if isinstance(test, EqualTo) else test.value
                self.wanted.append((FIELDS[test.attribute[0]], frozenset(values)))
            else:
                yield test

    def partitions(self) -> Sequence[InputPartition]:
        """One partition for each archive: those in manifests, or every archive where there is none."""
        where, root = located(self.path)
        names = [x.path for x in where.get_file_info(fs.FileSelector(root))]
        manifests = [x for x in names if re.search(r"/manifest-\w+\.json$", x)]
        if manifests:
            names = [f"{root}/{f}" for m in manifests for f in json.loads(where.open_input_stream(m).read())]
        return [WarcFile(x) for x in sorted(names) if re.search(r"\.warc(\.gz)?$", x)] or [WarcFile("")]

    def streams(self, where: fs.FileSystem, path: str) -> Iterator[tuple[IO[bytes], bool]]:
        """A stream for each record where their starts are known, else one for all; and which of the two it is."""
        if where.get_file_info(path + EDGES).type != fs.FileType.File:
            with where.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
                yield (gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw), False
            return
        with where.open_input_stream(path + EDGES, compression=None) as index:
            edges = np.frombuffer(index.read(), "<i8")
        with where.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
            for size in np.diff(edges).tolist():
                yield gzip.GzipFile(fileobj=io.BytesIO(raw.read(size))), True

    def records(self, stream: IO[bytes], alone: bool) -> Iterator[dict]:
        """Wanted records of a stream; one that is alone ends where nothing more of it is asked for."""
        while version := stream.readline():
            if not version.strip():
                continue
            fields = parse_fields(read_head(stream))
            left = int(fields.get("content-length") or 0)
            if any(fields.get(name) not in values for name, values in self.wanted):
                if alone:
                    return
                stream.read(left)
                continue
            row = {name: fields.get(field) for name, field in FIELDS.items()}
            row |= {"payload_bytes": left, "payload": None}
            if "application/http" in fields.get("content-type", ""):
                lines = read_head(stream)
                left -= sum(map(len, lines)) + 2
                row["payload_bytes"] = int(parse_fields(lines).get("content-length", left))
            unpacked = self.payload and row["record_type"] != "revisit"
            if unpacked or not alone:
                body = stream.read(left)
                row["payload"] = body if unpacked else None
            yield row
            if alone:
                return

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        where, _ = located(self.path)
        rows, size = [], 0
        for stream, alone in self.streams(where, partition.path):
            for row in self.records(stream, alone):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size >= BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write into a new folder instead")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format known to a session and let it push filters down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                 min_bytes: int = 0) -> DataFrame:
    """Records for web pages, with repeated payloads as revisits of the page that has the largest id.

    Only payloads of at least ``min_bytes`` are compared.  Null bodies are
    empty payloads, an empty table gives no records, and a page without an id gets
    a record without one.  Rows that repeat an id are a record each.  The largest id of each payload comes from sums that are
    combined before they are shuffled; the join that brings it back splits
    payloads that very many pages share.
    """
    full = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"),
                        F.encode(F.coalesce(F.col(body_col), F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("key", F.sha1("payload"))
    shared = full.where(F.length("payload") >= min_bytes).groupBy("key").agg(F.max("id").alias("first")).checkpoint()
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("id"))

    def name(column: str):
        return F.concat(F.lit("<urn:page:"), F.col(column), F.lit(">"))

    return full.join(shared, "key", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), name("id").alias("record_id"),
        F.when(revisit, name("first")).alias("refers_to"), "target_uri", F.lit(None).cast("string").alias("date"),
        "payload")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what they say of each page."""
    register_warc(spark)
    folder = full_path(spark, f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}")
    page_records(spark.read.parquet(f"{sf_dir}/pages.parquet")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").option("payload", "false").load(folder) \
        .where(F.col("record_type").isin("response", "revisit"))

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes",
                          F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
                          page("refers_to").alias("refers_to"))
