"""Export of captured responses as standard web archive files (WARC 1.1).

Every record is compressed on its own, so a reader takes one capture out of a large file by
its offset and length, which the index holds.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta
from http import HTTPStatus

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegraph.operators import responses
from sitegraph.sources import fs

INDEX_SCHEMA = "key string, url string, status int, n_bytes long, digest string, file string, offset long, length long"
_INDEX = pa.schema([("key", pa.string()), ("url", pa.string()), ("status", pa.int32()), ("n_bytes", pa.int64()),
                    ("digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"
PHRASES = {status.value: status.phrase for status in HTTPStatus}


def _headers(first: str, fields: dict[str, str | None]) -> bytes:
    """A block of header lines; fields without a value are left out."""
    lines = [first, *(f"{name}: " + re.sub(r"\r\n|\r|\n", " ", value) for name, value in fields.items() if value is not None)]
    return "".join(f"{line}\r\n" for line in [*lines, ""]).encode("utf-8", "replace")


def _record(kind: str, name: str, date: str, content_type: str, block: bytes, **fields: str) -> bytes:
    """One compressed record.  Its id follows from ``name`` and ``date``, so that a repeated task writes the same bytes."""
    head = _headers("WARC/1.1", {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {name}')}>",
        "WARC-Date": date,
        **{f"WARC-{field.replace('_', '-')}": value for field, value in fields.items()},
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    })
    return gzip.compress(head + block + b"\r\n\r\n", mtime=0)


def _date(micros: int) -> str:
    return (datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def _response(row: dict) -> tuple[bytes, int, str]:
    """The record of a captured response, the length of its body and the body's digest."""
    body, status = row["body"] or b"", row["status"] or 0
    digest = "sha1:" + b32encode(hashlib.sha1(body).digest()).decode()
    http = _headers(f"HTTP/1.1 {status:03} {PHRASES.get(status, '')}",
                    {"Content-Type": row["content_type"], "Location": row["location"]})
    record = _record("response", row["key"], _date(row["micros"]), "application/http;msgtype=response", http + body,
                     Target_URI=row["url"], Payload_Digest=digest)
    return record, len(body), digest


def _writer(root: str, created: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes a partition's rows as one file, which gets its name when it is complete."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"captures-{TaskContext.get().partitionId():06}.warc.gz"
        unfinished = os.path.join(root, f".{name}.{uuid.uuid4().hex}")
        info = b"software: sitegraph\r\nformat: WARC File Format 1.1\r\n"
        out = None
        try:
            for batch in batches:
                if out is None:
                    out = open(unfinished, "wb")
                    out.write(_record("warcinfo", name, created, "application/warc-fields", info, Filename=name))
                index = []
                for row in batch.to_pylist():
                    record, n_bytes, digest = _response(row)
                    index.append({"key": row["key"], "url": row["url"], "status": row["status"], "n_bytes": n_bytes,
                                  "digest": digest, "file": name, "offset": out.tell(), "length": len(record)})
                    out.write(record)
                yield pa.RecordBatch.from_pylist(index, _INDEX)
            if out is not None:
                out.close()
                os.replace(unfinished, os.path.join(root, name))
        finally:
            if out is not None and os.path.exists(unfinished):
                out.close()
                os.remove(unfinished)

    return write


def export_web_archive(web_responses: DataFrame, root: str) -> DataFrame:
    """Write one response record per crawl key to archive files in ``root``; return their index.

    ``root`` must be an absolute path that every executor mounts.  The files are written by the
    executors and complete as soon as they have their names.  A file holds a shuffle partition, in order
    of the keys, so a task that runs again replaces its file by an equal one.  The index is
    written to ``root/index`` at the end; where it is there already, nothing is exported again.
    A missing body counts as empty, a missing status as 000.
    """
    spark = web_responses.sparkSession
    if "://" in root or not os.path.isabs(root):
        raise ValueError(f"an archive needs an absolute path on a file system that every executor mounts, not {root}")
    index = os.path.join(root, "index")
    if not fs.exists(spark, os.path.join(index, "_SUCCESS")):
        os.makedirs(root, exist_ok=True)
        rows = responses.ingest_responses(web_responses, [*responses.PAGE_COLUMNS, "fetched_at"])
        rows = rows.withColumn("micros", F.coalesce(F.unix_micros("fetched_at"), F.lit(0))).drop("fetched_at", "site")
        created = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        # Merged partitions would deal the keys over other files when an export that failed is repeated.
        merging = spark.conf.get(COALESCE)
        spark.conf.set(COALESCE, "false")
        try:
            rows.sortWithinPartitions("key").mapInArrow(_writer(root, created), INDEX_SCHEMA).write.mode("overwrite").parquet(index)
        finally:
            spark.conf.set(COALESCE, merging)
    return spark.read.schema(INDEX_SCHEMA).parquet(index)
