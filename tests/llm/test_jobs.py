"""Compare the corpus jobs with brute-force reference implementations on the sample tables."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from rimecast.llm.jobs import CORPUS_JOBS, load_corpus_sql
from rimecast.session import run_concurrently
from tests.llm.corpora import collect_sorted, sort_rows
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_line_dedup import reference_dedup
from tests.llm.test_neighbours import reference_search, recall
from tests.llm.test_ngram_model import reference_scores
from tests.llm.test_pieces import bpe_model
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_groups
from tests.llm.test_warc import reference_records
from tests.support import query


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def hash_bucket(doc_id: int, n_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_buckets


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def read(sample):
    def read_rows(name, *columns):
        return list(
            zip(
                *pq.read_table(sample / f"{name}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture(scope="module")
def docs(read):
    return read("documents", "doc_id", "text")


@pytest.fixture(scope="module")
def results(spark, sample):
    job_runners = [
        lambda job=job: collect_sorted(job(spark, str(sample)))
        for job in CORPUS_JOBS.values()
    ]
    return dict(zip(CORPUS_JOBS, run_concurrently(spark, *job_runners)))


@pytest.mark.parametrize(
    "name", ["repeated_substrings", "benchmark_contamination", "deduplicated_lines"]
)
def test_job_matches_reference_sql(results, sample, name):
    assert results[name] == sort_rows(
        row.values() for row in query(str(sample), load_corpus_sql(name)).to_pylist()
    )


def test_simhash_groups(results, docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_groups(docs)
    ]
    assert results["simhash_groups"] == sort_rows(expected)


def test_nearest_vectors(results, read):
    vectors = [row for row in read("embeddings", "vec_id", "embedding") if row[1]]
    exact_neighbours = list(
        reference_search(vectors, [vec_id for vec_id, _ in vectors if vec_id % 20 == 0])
    )
    assert sort_rows(row[:2] for row in results["nearest_vectors"]) == sort_rows(
        row[:2] for row in exact_neighbours
    )
    assert recall(results["nearest_vectors"], exact_neighbours) >= 0.95


def test_archived_pages(results, read):
    assert results["archived_pages"] == sort_rows(
        reference_records(read("pages", "page_id", "url", "html"))
    )


def test_hilbert_shards(results, docs):
    actual = results["hilbert_shards"]
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert [row[:3] for row in actual] == sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_docs
    )
    shard_sizes = Counter(row[4] for row in actual)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert {row[3:] for row in actual} == {
        ("rows", shard, slot, None)
        for shard in shard_sizes
        for slot in range(shard_sizes[shard])
    }


def test_language_predictions(results, read):
    labels = {
        doc_id: lang
        for doc_id, lang, text in read("documents", "doc_id", "lang", "text")
        if lang and text
    }
    actual = results["language_predictions"]
    assert all(
        held_out == (hash_bucket(doc_id, 4) == 2) and 0 <= score <= 1
        for doc_id, held_out, _, score, _ in actual
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, *_ in actual
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_repeated_substrings(results, docs):
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in reference_remove_repeats(docs)
    ]
    assert results["repeated_substrings"] == sort_rows(expected)


def test_ngram_scores(results, docs):
    actual = results["ngram_scores"]
    expected = sort_rows(
        reference_scores(docs, lambda doc_id: hash_bucket(doc_id, 10) == 0)
    )
    n_train_tokens = sum(row[2] for row in expected if not row[1])
    assert [row[:5] for row in actual] == [
        (*row[:4], n_train_tokens) for row in expected
    ]
    assert [row[5] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-12
    )
    assert sum(row[6] for row in actual) == pytest.approx(
        sum(row[5] for row in expected), rel=0.01
    )


def test_benchmark_contamination(results, docs, read):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_contamination(
            docs, read("benchmark", "item_id", "text")
        )
    ]
    assert [row[:6] for row in results["benchmark_contamination"]] == sort_rows(
        expected
    )


def test_deduplicated_lines(results, docs):
    reference_rows = reference_dedup([row for row in docs if row[1] is not None])
    expected = [
        (doc_id, n_lines, len(deleted), text)
        for doc_id, text, n_lines, deleted in reference_rows
    ]
    assert [row for row in results["deduplicated_lines"] if row[1]] == sort_rows(
        expected
    )


def test_piece_tokens(results, docs):
    tokenizer = SentencePieceProcessor(model_proto=bpe_model())
    encoded_docs = [
        (doc_id, None if text is None else tokenizer.encode(text))
        for doc_id, text in docs
    ]
    assert results["piece_tokens"] == sort_rows(
        (doc_id, token_ids, True, len(token_ids or []))
        for doc_id, token_ids in encoded_docs
    )
