"""End-to-end tests of every corpus job on empty tables and extreme inputs. All text is synthetic."""

import base64
import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from rimecast.llm.jobs import CORPUS_JOBS
from rimecast.session import run_concurrently
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted,
    sort_rows,
    random_text,
    make_dataframe,
)

LONG_TEXT_SIZE = 400_000
ONE_LETTER, ONE_WORD, ONE_LINE, BLOB, BLANK, BROKEN = range(1, 7)
# Deliberate corruption: this placeholder is replaced with two invalid UTF-8 bytes when the tables are written.
BAD, BAD_BYTES = "\ue000", b"\xff\xc3"
TEXTS = [
    (ONE_LETTER, "a" * LONG_TEXT_SIZE),
    (ONE_WORD, "ha " * LONG_TEXT_SIZE),
    (ONE_LINE, "x\n" * LONG_TEXT_SIZE),
    (BLOB, base64.b32encode(random.Random(1).randbytes(LONG_TEXT_SIZE)).decode()),
    (BLANK, " \n" * LONG_TEXT_SIZE),
    (BROKEN, f"cut{BAD} off"),
    (2**63 - 1, random_text(1, 300)),
    (-(2**63), random_text(1, 300)),
    *EDGE_CASE_DOCUMENTS,
]
# Names of the jobs' output and intermediate columns.
RESULT_COLUMNS = [
    "size",
    "slot",
    "law",
    "held_out",
    "lang_pred",
    "rejected",
    "n_tokens",
    "rank",
    "payload",
    "digest",
]
TABLES = {
    "documents": (
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        [
            (*row, ["aa", f"b{BAD}", None][index % 3], [None, BAD][index % 2], None)
            for index, row in enumerate(TEXTS)
        ],
    ),
    "pages": (
        "page_id bigint, url string, html string",
        [
            (page_id, BAD if page_id == BROKEN else None, html)
            for page_id, html in TEXTS
        ],
    ),
    "benchmark": (
        "item_id string, text string",
        [
            ("1", "ha " * 300),
            ("2", None),
            ("3", ""),
            (None, "x"),
            ("4", "?!"),
            (BAD, f"cut{BAD}"),
        ],
    ),
    "embeddings": (
        "vec_id bigint, embedding array<float>",
        [
            (0, [3e38, 3e38]),
            (20, [1e-45, 0.0]),
            (1, [-1.0, 0.0]),
            (40, None),
            (60, [0.0, -0.0]),
            (None, [1.0, 1.0]),
        ],
    ),
}


def run_all(spark, data_dir, with_rows):
    for name, (schema, rows) in TABLES.items():
        df = make_dataframe(spark, rows if with_rows else [], schema).withColumns(
            {column: F.lit("") for column in RESULT_COLUMNS}
        )
        string_columns = [
            field.split()[0]
            for field in schema.split(", ")
            if field.endswith(" string")
        ]
        corrupted_columns = {
            column: F.replace(column, F.lit(BAD), F.lit(BAD_BYTES).cast("string"))
            for column in string_columns
        }
        df.withColumns(corrupted_columns).write.parquet(f"{data_dir}/{name}.parquet")
    job_runners = [
        lambda job=job: job(spark, str(data_dir)).checkpoint()
        for job in CORPUS_JOBS.values()
    ]
    return dict(zip(CORPUS_JOBS, run_concurrently(spark, *job_runners)))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_all(spark, tmp_path_factory.mktemp("extreme"), with_rows=True)


def test_empty_tables_return_empty_results_with_same_schema(spark, tmp_path, results):
    for name, result in run_all(spark, tmp_path, with_rows=False).items():
        assert result.isEmpty() and result.dtypes == results[name].dtypes


@pytest.mark.parametrize("name", sorted(set(CORPUS_JOBS) - {"nearest_vectors"}))
def test_returns_one_result_per_input_row(results, name):
    assert collect_sorted(results[name].select(results[name].columns[0])) == sort_rows(
        row[:1] for row in TEXTS
    )


@pytest.mark.parametrize(
    "name, doc_id, column, expected",
    [
        ("repeated_substrings", ONE_LETTER, "n_removed", LONG_TEXT_SIZE),
        ("repeated_substrings", BLOB, "n_removed", 0),
        ("benchmark_contamination", ONE_WORD, "n_hit", LONG_TEXT_SIZE),
        ("benchmark_contamination", ONE_WORD, "longest_match", 300),
        ("benchmark_contamination", ONE_LINE, "n_items", 0),
        ("deduplicated_lines", ONE_LINE, "text", "x\n"),
        ("deduplicated_lines", BLANK, "n_removed", 0),
        ("simhash_groups", BLANK, "fingerprint", "0" * 16),
        ("simhash_groups", 2**63 - 1, "component_id", -(2**63)),
        ("ngram_scores", ONE_WORD, "n_tokens", LONG_TEXT_SIZE + 1),
        ("language_predictions", BLANK, "lang_pred", "und"),
        ("hilbert_shards", ONE_LETTER, "size", LONG_TEXT_SIZE + 1),
        ("piece_tokens", BLOB, "round_trip", True),
    ],
)
def test_extreme_texts_are_processed_without_truncation(
    results, name, doc_id, column, expected
):
    assert collect_sorted(results[name].where(F.col("doc_id") == doc_id), column) == [
        (expected,)
    ]


def test_invalid_utf8_is_preserved_or_reported(results):
    def get_value(name, column):
        return results[name].where(results[name][0] == BROKEN).first()[column]

    raw_bytes = b"cut" + BAD_BYTES + b" off"
    assert get_value("hilbert_shards", "text_crc32") == zlib.crc32(raw_bytes)
    assert (
        get_value("repeated_substrings", "kept_sha256")
        == hashlib.sha256(raw_bytes).hexdigest()
    )
    assert (
        base64.b32decode(get_value("archived_pages", "payload_digest"))
        == hashlib.sha1(raw_bytes).digest()
    )
    assert get_value("benchmark_contamination", "n_items") == 1
    assert get_value("language_predictions", "lang_pred") != "und"
    assert get_value("piece_tokens", "n_tokens") > 0 and not get_value(
        "piece_tokens", "round_trip"
    )


def test_nearest_vectors_handles_extreme_magnitudes(results):
    actual = collect_sorted(results["nearest_vectors"], "query_id", "rank", "vec_id")
    assert actual == [(0, 1, 20), (0, 2, 1), (20, 1, 0), (20, 2, 1)]
