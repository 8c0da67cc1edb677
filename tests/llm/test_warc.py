import base64
import hashlib
import io
import shutil

import pytest
import zstandard
from pyspark import TaskContext

from rimecast.llm import jobs, warc
from rimecast.llm.seekable import FrameReader
from tests.llm.corpora import collect_sorted, sort_rows, random_text, make_dataframe

SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages. One payload mimics a WARC record boundary.
PAGES = [
    *(
        (
            page_id,
            f"http://example.com/{page_id}",
            f"<p>{random_text(page_id % 25, 60)}</p>",
        )
        for page_id in range(60)
    ),
    (100, None, None),
    (101, "http://example.com/é b\r\nWARC-Type: revisit", ""),
    (102, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (103, "http://example.com/long", "é" * 2_000_000),
    *[(104, "http://example.com/twice", "twice")] * 2,
    (None, "http://example.com/anonymous", "twice"),
]


def reference_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_page_id = max(
            other_id
            for other_id, _, other_html in pages
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None)
            if page_id == response_page_id
            else ("revisit", response_page_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    settings = warc.ArchiveSettings(
        frame_bytes=2000, frames_per_bundle=3, min_revisit_bytes=6
    )
    warc.write_archive(make_dataframe(spark, PAGES, SCHEMA), str(archive_dir), settings)
    return archive_dir


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_archived_records_match_reference(spark, tmp_path, pages):
    make_dataframe(spark, pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_sorted(jobs.archived_pages(spark, str(tmp_path))) == sort_rows(
        reference_records(pages)
    )


def test_payloads_round_trip_and_orphan_files_are_ignored(spark, archive):
    shutil.copy(
        next(archive.glob("bundles/*.zst")), archive / "bundles" / "orphan.warc.zst"
    )
    records = warc.read_archive(spark, str(archive)).collect()
    payloads = {record.record_id: record.payload for record in records}
    actual = [
        (record.page_id, payloads[record.refers_to or record.record_id].decode())
        for record in records
    ]
    assert sort_rows(actual) == sort_rows(
        (page_id, html or "") for page_id, _, html in PAGES
    )
    headers_by_page_id = {
        record.page_id: (record.record_type, record.url) for record in records
    }
    assert headers_by_page_id[100] == ("response", "about:blank")
    assert headers_by_page_id[101] == (
        "response",
        "http://example.com/é%20b%0D%0AWARC-Type:%20revisit",
    )


def test_task_retries_do_not_drop_or_duplicate_records(spark, tmp_path, monkeypatch):
    write_bundles = warc._write_bundles

    def fail_after_first_bundle(*args):
        for index_batch in write_bundles(*args):
            yield index_batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError

    monkeypatch.setattr(warc, "_write_bundles", fail_after_first_bundle)
    settings = warc.ArchiveSettings(frame_bytes=2000, frames_per_bundle=2)
    warc.write_archive(make_dataframe(spark, PAGES, SCHEMA), str(tmp_path), settings)
    assert collect_sorted(
        warc.read_archive(spark, str(tmp_path)), "page_id"
    ) == sort_rows(page[:1] for page in PAGES)


def test_bundles_are_valid_zstandard_and_index_locates_records(spark, archive):
    index = warc.read_index(spark, str(archive)).collect()
    assert max(entry.frame for entry in index) == 2 and any(
        entry.offset for entry in index
    )
    for entry in index:
        data = (archive / "bundles" / entry.bundle).read_bytes()
        record = FrameReader(io.BytesIO(data)).frame(entry.frame)[entry.offset :][
            : entry.length
        ]
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: <{entry.record_id}>".encode() in record
        )
        assert (
            record
            in zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )


def test_fetch_by_id_matches_full_scan(spark, archive):
    expected = warc.read_archive(spark, str(archive)).where("page_id IN (3, 58, 102)")
    assert collect_sorted(warc.fetch_records(expected, str(archive))) == collect_sorted(
        expected
    )


def test_truncated_bundle_raises_error(archive):
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(next(archive.glob("bundles/*.zst")).read_bytes()[:-1]))
