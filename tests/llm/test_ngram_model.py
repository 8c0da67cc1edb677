import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimecast.llm import bloom, ngram_model
from rimecast.llm.ngram_model import (
    NgramSettings,
    score_documents,
    tokenize,
    train_ngram_model,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_words,
    collect_sorted,
    sort_rows,
    random_text,
    make_dataframe,
)

END_TOKEN = " end "
SETTINGS = NgramSettings(tokens_per_shard=700)
SENTENCES = [random_text(seed, 8) for seed in range(30)]
ROWS = [
    *(
        (doc_id, "\n".join(random.Random(doc_id).choices(SENTENCES, k=6)))
        for doc_id in range(10, 70)
    ),
    (1, " ".join(SENTENCES)),
    (2, " ".join(reversed(" ".join(SENTENCES).split()))),
    (3, "never seen " * 4000),
    *EDGE_CASE_DOCUMENTS,
]


def reference_scores(rows, is_held_out):
    """Yield reference document scores, using a dictionary instead of the Bloom filter."""
    texts = [[END_TOKEN, *ascii_words(text), END_TOKEN] for _, text in rows]
    training_texts = [
        tokens for (doc_id, _), tokens in zip(rows, texts) if not is_held_out(doc_id)
    ]
    word_counts = Counter(token for tokens in training_texts for token in tokens[1:])
    ngram_counts = Counter({(word,): count for word, count in word_counts.items()})
    ngram_counts.update(
        tuple(tokens[i : i + n])
        for tokens in training_texts
        for n in (2, 3)
        for i in range(len(tokens) - n + 1)
    )
    codebooks = {n: SETTINGS.codebook(n) for n in (1, 2, 3)}
    smoothed_total = word_counts.total() + 0.1 * (len(word_counts) + 1)

    def get_quantized_count(ngram):
        return float(
            codebooks[len(ngram)].counts(
                codebooks[len(ngram)].levels(ngram_counts[tuple(ngram)])
            )
        )

    for (doc_id, _), tokens in zip(rows, texts):
        score = 0
        for i in range(1, len(tokens)):
            probability = (
                get_quantized_count(tokens[i : i + 1]) + 0.1
            ) / smoothed_total
            for start in range(i - 1, max(i - 3, -1), -1):
                if context_count := get_quantized_count(tokens[start:i]):
                    weight = 0.4 * context_count / (context_count + 20)
                    probability = (
                        weight
                        * get_quantized_count(tokens[start : i + 1])
                        / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        token_counts = [word_counts[token] for token in tokens[1:]]
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), unigram_score, score


@pytest.fixture(scope="module")
def trained(spark):
    blocks = tokenize(make_dataframe(spark, ROWS), F.col("doc_id").isin(1, 2, 3))
    model = train_ngram_model(blocks, SETTINGS)
    return blocks, model, collect_sorted(score_documents(blocks, model))


def test_scores_match_reference_within_false_positive_tolerance(trained):
    _, model, actual = trained
    expected = sort_rows(reference_scores(ROWS, lambda doc_id: doc_id in (1, 2, 3)))
    assert model.n_shards > 3 and model.n_tokens == sum(
        row[2] for row in expected if not row[1]
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-12
    )
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=0.02, abs=1.5
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_singleton_ngrams_are_counted_once(spark, max_broadcast_bytes):
    text = " ".join(f"w{i}" for i in range(50))
    blocks = tokenize(
        make_dataframe(spark, [(1, text), (2, text)]), F.col("doc_id") == 2
    )
    unigram, weight = 1.1 / (51 + 0.1 * 52), 0.4 / 21
    bigram = weight + (1 - weight) * unigram
    trigram = weight + (1 - weight) * bigram
    actual = (
        score_documents(blocks, train_ngram_model(blocks), max_broadcast_bytes)
        .where("held_out")
        .first()
    )
    assert actual["score"] == pytest.approx(
        math.log10(bigram) + 50 * math.log10(trigram), rel=1e-12
    )


def test_word_order_affects_ngram_score_but_not_unigram_score(trained):
    scores = {row[0]: row[4:] for row in trained[2]}
    assert scores[1][0] == pytest.approx(scores[2][0])
    assert scores[1][1] > scores[1][0] > scores[2][1]


def test_scores_match_when_filter_exceeds_broadcast_threshold(trained):
    blocks, model, expected = trained
    assert (
        collect_sorted(score_documents(blocks, model, max_broadcast_bytes=0))
        == expected
    )


def test_higher_order_training_ngrams_are_shuffled_to_shards_only_once(
    spark, monkeypatch
):
    def consult_spy(blocks, model, lanes, order, look_up):
        queried_orders.append(order)
        return original_consult(blocks, model, lanes, order, look_up)

    blocks = tokenize(make_dataframe(spark, ROWS), F.col("doc_id").isin(1, 2))
    model = train_ngram_model(blocks, SETTINGS)
    original_consult = ngram_model._consult
    queried_orders = []
    expected = collect_sorted(score_documents(blocks, model))
    monkeypatch.setattr(ngram_model, "_consult", consult_spy)
    assert (
        collect_sorted(score_documents(blocks, model, max_broadcast_bytes=0))
        == expected
    )
    assert queried_orders == [1]


def test_scores_match_with_single_row_arrow_batches(trained, set_option):
    blocks, _, expected = trained
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    assert (
        collect_sorted(
            score_documents(
                blocks, train_ngram_model(blocks, SETTINGS), max_broadcast_bytes=0
            )
        )
        == expected
    )


def test_small_model_scores_large_corpus_with_salted_shards(spark, trained):
    small_model = train_ngram_model(tokenize(make_dataframe(spark, ROWS[:3])), SETTINGS)
    actual = collect_sorted(
        score_documents(trained[0], small_model, max_broadcast_bytes=0)
    )
    vocabulary = {word for _, text in ROWS[:3] for word in ascii_words(text)}
    expected = [
        (doc_id, 1 + sum(word in vocabulary for word in ascii_words(text)))
        for doc_id, text in ROWS
    ]
    assert sort_rows((row[0], row[3]) for row in actual) == sort_rows(expected)
    assert actual == collect_sorted(score_documents(trained[0], small_model))


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 50_000, np.uint64)
    levels = rng.geometric(0.4, 50_000) - 1
    shard = bloom.build_shard(keys, levels)
    actual = bloom.probe_levels(shard, np.array([0, len(shard)]), keys)
    assert (actual >= levels).all() and (actual > levels).mean() < 0.015


def test_empty_model_scores_empty_input_and_long_document(spark):
    empty_blocks = tokenize(make_dataframe(spark, []))
    model = train_ngram_model(empty_blocks)
    assert collect_sorted(score_documents(empty_blocks, model)) == []
    blocks = tokenize(make_dataframe(spark, [(1, "word " * 10**6)]))
    assert collect_sorted(score_documents(blocks, model)) == [
        (1, False, 10**6 + 1, 0, 0.0, 0.0)
    ]
