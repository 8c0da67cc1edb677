"""WARC 1.1 archives stored as seekable Zstandard bundles, with an index from record ID to frame location.

An archive is a directory containing ``bundles/*.warc.zst`` and the Parquet table ``index``. Executors write the
bundles, so the directory must be on shared storage that pyarrow can open. A bundle is moved to its final path only
once complete, and is visible to readers only if listed in the index, which Spark commits. Failed or retried tasks
therefore cannot drop or duplicate records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimecast.files import SharedPath, open_file_system
from rimecast.llm.frames import stage_to_parquet
from rimecast.llm.seekable import FrameReader, FrameWriter

# Constants defined by the WARC and HTTP standards.
_VERSION, _BLANK_LINE = "WARC/1.1", b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7F]")

_TEXT, _NUMBER = pa.string(), pa.int64()
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "bundle": _TEXT,
        "frame": _NUMBER,
        "offset": _NUMBER,
        "length": _NUMBER,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "record_type": _TEXT,
        "page_id": _NUMBER,
        "url": _TEXT,
        "payload_digest": _TEXT,
        "refers_to": _TEXT,
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive write options.

    A frame is flushed once it reaches ``frame_bytes``. Payloads below ``min_revisit_bytes`` are never deduplicated.
    """

    frame_bytes: int = 1 << 20
    frames_per_bundle: int = 256
    level: int = 3
    min_revisit_bytes: int = 0
    captured_at: datetime = field(default_factory=partial(datetime.now, UTC))


def write_archive(
    pages: DataFrame, folder: str, settings: ArchiveSettings | None = None
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new archive and return its index.

    Payloads are deduplicated: the page with the highest ID becomes the response record and the rest become revisit
    records that refer to it. Null IDs sort lowest, and ties are broken by record ID, a hash of the page ID, URL and
    payload. Duplicate rows therefore produce duplicate records.

    A null html becomes an empty payload and a null url becomes 'about:blank'. Spaces and control characters in URLs
    are percent-encoded. Invalid UTF-8 is preserved in payloads and replaced in URLs. Records are never split across
    frames, regardless of size. Other columns are ignored.
    """
    spark = pages.sparkSession
    settings = settings or ArchiveSettings()
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    captures = (
        pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            payload,
        )
        .withColumn("digest", F.unhex(F.sha1("payload")))
        .withColumn("record", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    responses = stage_to_parquet(
        captures.where(F.length("payload") >= settings.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("n"),
            F.max(F.struct("page_id", "record"))["record"].alias("response"),
        )
        .where("n > 1")
    )
    write_partition = partial(_write_bundles, SharedPath(spark, folder).uri(), settings)
    index = captures.join(responses, "digest", "left").mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: each record's ID, bundle, frame, and byte offset and length in the uncompressed frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as (record_id, record_type, page_id, url, payload_digest, refers_to, payload).

    Revisit records have a null payload and refer to their response by record ID. A digest mismatch raises an error.
    """
    bundles = stage_to_parquet(read_index(spark, folder).select("bundle").distinct())
    scan = partial(_scan_bundles, SharedPath(spark, folder).uri())
    return bundles.repartition(max(1, bundles.count())).mapInArrow(
        scan, from_arrow_schema(_RECORD_SCHEMA)
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Look up records by the record_id column, reading only their frames. The schema matches ``read_archive``."""
    spark = record_ids.sparkSession
    entries = read_index(spark, folder).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    by_frame = entries.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return by_frame.mapInArrow(
        partial(_fetch_indexed_records, SharedPath(spark, folder).uri()),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _bundle_folder(archive_uri: str) -> tuple[FileSystem, str]:
    return open_file_system(f"{archive_uri}/bundles")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for i in range(0, len(batch), 256)
        for row in batch.slice(i, 256).to_pylist()
    )


def _record_id(hex_digest: str) -> str:
    return uuid.UUID(hex_digest, version=3).urn


def _format_record(capture: dict, date: str) -> bytes:
    is_revisit = capture["response"] not in (None, capture["record"])
    block = _HTTP_HEAD % len(capture["payload"]) + (
        b"" if is_revisit else capture["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{_record_id(capture['record'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), capture["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            f"<{_record_id(capture['response'])}>" if is_revisit else None
        ),
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_records(data: bytes) -> Iterator[dict]:
    offset = 0
    while offset < len(data):
        block_start = data.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
        fields = dict(
            line.split(": ", 1)
            for line in data[offset:block_start].decode().split("\r\n")[1:-2]
        )
        block_end = block_start + int(fields["Content-Length"])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = None
        if fields["WARC-Type"] == "response":
            payload = data[
                data.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : block_end
            ]
            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(
                    f"the payload of {fields['WARC-Record-ID']} does not match its digest"
                )
        yield {
            "record_id": fields["WARC-Record-ID"].strip("<>"),
            "record_type": fields["WARC-Type"],
            "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "url": fields["WARC-Target-URI"],
            "payload_digest": digest,
            "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
            "payload": payload,
        }
        offset = block_end + len(_BLANK_LINE)


def _iter_frames(
    captures: Iterable[dict], settings: ArchiveSettings
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield each frame as a list of (record ID, serialized record) pairs."""
    date = settings.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    frame = []
    size = 0
    for capture in captures:
        frame.append(
            (_record_id(capture["record"]), record := _format_record(capture, date))
        )
        size += len(record)
        if size >= settings.frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundles(
    uri: str, settings: ArchiveSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (fs, folder), frames = _bundle_folder(uri), _iter_frames(_rows(batches), settings)
    fs.create_dir(folder)
    for bundle_number, first_frame in enumerate(frames):
        temp_path, entries, bundle_hash = (
            f"{folder}/.{uuid.uuid4().hex}",
            [],
            hashlib.md5(),
        )
        with fs.open_output_stream(temp_path, compression=None) as stream:
            writer = FrameWriter(stream, settings.level)
            for records in chain(
                [first_frame], islice(frames, settings.frames_per_bundle - 1)
            ):
                frame, offset = (
                    writer.append(b"".join(record for _, record in records)),
                    0,
                )
                for record_id, record in records:
                    entries.append(
                        {
                            "record_id": record_id,
                            "frame": frame,
                            "offset": offset,
                            "length": len(record),
                        }
                    )
                    bundle_hash.update(record_id.encode())
                    offset += len(record)
            writer.finish()
        # Two task attempts produce the same file name only if they wrote the same records in the same order.
        bundle = f"{TaskContext.get().partitionId():06}-{bundle_number:03}-{bundle_hash.hexdigest()}.warc.zst"
        fs.move(temp_path, f"{folder}/{bundle}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"bundle": bundle} for entry in entries], _INDEX_SCHEMA
        )


def _scan_bundles(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _bundle_folder(uri)
    for row in _rows(batches):
        with fs.open_input_file(f"{folder}/{row['bundle']}") as stream:
            reader = FrameReader(stream)
            for frame in range(reader.n_frames):
                yield pa.RecordBatch.from_pylist(
                    list(_parse_records(reader.frame(frame))), _RECORD_SCHEMA
                )


def _fetch_indexed_records(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _bundle_folder(uri)
    for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{bundle}") as stream:
            reader = FrameReader(stream)
            for frame, entries in groupby(bundle_entries, itemgetter("frame")):
                data = reader.frame(frame)
                records = b"".join(
                    data[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in entries
                )
                yield pa.RecordBatch.from_pylist(
                    list(_parse_records(records)), _RECORD_SCHEMA
                )
