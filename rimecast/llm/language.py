"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

The model is trained with stochastic gradient descent on a bounded sample. Its probabilities are then calibrated on
held-out documents, so a confidence threshold reflects the probability that a prediction is correct.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimecast.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_lengths,
    sliding_uint64,
    slices_by_weight,
)
from rimecast.llm.words import SPLIT_ON_NON_LETTERS, SPACE, split_words

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.6
MAX_LANGUAGES = 256

_SUBWORD_BYTES = (2, 3, 4)
_BUCKET_BITS = 17
_NO_SUBWORD = 1 << _BUCKET_BITS
_PASSAGE_CHARS = 160
_MAX_CHUNK_ELEMENTS = 1 << 19


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and training hyperparameters.

    About ``docs_per_language`` documents per language are sampled and split into 160-character passages. At most
    ``max_passages`` of these are used, which bounds training memory and time regardless of corpus size.
    """

    docs_per_language: int = 1000
    max_passages: int = 20_000
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """Subword bucket embeddings, softmax weights and calibration parameters.

    Logits are multiplied by ``sharpness * n / (n + half_evidence)`` for a text of n subwords, because a mean over
    fewer embeddings is less reliable.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0

    def probabilities(
        self, logit_sums: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logit_sums * (self.sharpness / (n_subwords + self.half_evidence))[:, None]
        )


def train_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with no language or no letters.

    The result is independent of row order. If no rows are usable, the model has no languages.
    """
    sample = _sample_passages(docs, settings)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    passages = sample["passage"].combine_chunks()
    held_out = np.array(sample["kept_out"].to_pylist(), bool)
    held_out &= np.isin(labels, labels[~held_out])
    model_params = _fit_sgd(
        passages.filter(~held_out), labels[~held_out], len(languages), settings
    )
    model = LanguageModel(tuple(languages), *model_params)
    return (
        _calibrate(model, passages.filter(held_out).to_pylist(), labels[held_out])
        if held_out.any()
        else model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add lang_pred, score and rejected columns to ``docs``, replacing any existing columns with those names.

    Predictions use the full text and no other column. ``score`` is the calibrated probability of ``lang_pred``, and
    documents scoring below ``min_confidence`` are rejected. Ties go to the language that sorts first. Texts that are
    null or have no letters are labelled 'und', scored 0 and rejected, as are all texts if the model has no languages.
    Invalid UTF-8 bytes are read as replacement characters.
    """
    prediction = _predict_language(docs, model)
    columns = {
        "lang_pred": prediction["lang"],
        "score": prediction["score"],
        "rejected": _is_rejected(prediction, min_confidence),
    }
    return docs.withColumns(columns)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``identify_languages`` rejects, leaving the rest unchanged."""
    return docs.where(~_is_rejected(_predict_language(docs, model), min_confidence))


def _is_rejected(prediction: Column, min_confidence: float) -> Column:
    return (prediction["score"] < min_confidence) | (prediction["score"] == 0)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    # Safe to broadcast: model size is bounded by the bucket count and MAX_LANGUAGES.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang string, score double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        label_names = pa.array([*local_model.languages, UNDETERMINED])
        bucket_logits = local_model.embeddings @ local_model.weights
        for texts in batches:
            probabilities = local_model.probabilities(
                *_sum_over_subwords(bucket_logits, texts)
            )
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            label_indices = np.where(
                is_valid, probabilities.argmax(axis=1), len(local_model.languages)
            )
            yield pa.StructArray.from_arrays(
                [label_names.take(label_indices), probabilities.max(axis=1) * is_valid],
                ["lang", "score"],
            )

    return classify(F.when(_has_letter(), F.make_valid_utf8("text")))


def _sample_passages(docs: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Sample documents per language, then passages from throughout them. Flag 20% of the documents as held out."""
    labelled_df = docs.where(F.col("lang").isNotNull()).select(
        F.make_valid_utf8("lang").alias("lang"), "text"
    )
    language_counts = (
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {MAX_LANGUAGES} languages")
    sample_bucket = F.pmod(F.xxhash64("text", F.lit(settings.seed)), F.col("count"))
    return (
        labelled_df.join(
            F.broadcast(docs.sparkSession.createDataFrame(language_counts)), "lang"
        )
        .where((sample_bucket < settings.docs_per_language) & _has_letter())
        .select(
            "lang",
            (F.pmod(F.hash("text"), F.lit(5)) == 0).alias("kept_out"),
            F.regexp_extract_all(
                "text", F.lit(rf"(?s).{{1,{_PASSAGE_CHARS}}}"), 0
            ).alias("passages"),
        )
        .select("lang", "kept_out", F.explode_outer("passages").alias("passage"))
        .groupBy("lang", "passage")
        .agg(F.min("kept_out").alias("kept_out"))
        .orderBy(F.xxhash64("passage", "lang", F.lit(settings.seed)))
        .limit(settings.max_passages)
        .toArrow()
    )


def _normalize_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the lowercased words as one space-delimited buffer, and the offset of each text's leading space."""
    words = split_words(pc.utf8_lower(texts), SPLIT_ON_NON_LETTERS)
    return b" " + words.data, words.word_offsets[words.text_offsets]


def _hash_subwords(data: bytes, start: int, stop: int) -> np.ndarray:
    """Return the hash bucket for each subword length and position. Only the first and last bytes may be spaces."""
    size = stop - start
    chunk = data[start : stop + 8].ljust(size + 8)
    byte_windows = sliding_uint64(chunk)[:size].copy()
    is_space = np.frombuffer(chunk, np.uint8) == SPACE
    buckets = np.empty((len(_SUBWORD_BYTES), size), np.int32)
    for row, length in zip(buckets, _SUBWORD_BYTES):
        row[:] = ((byte_windows & ((1 << 8 * length) - 1)) * GOLDEN_RATIO_64) >> (
            64 - _BUCKET_BITS
        )
        for offset in range(1, length - 1):
            np.putmask(row, is_space[offset : offset + size], _NO_SUBWORD)
    return buckets


def _sum_over_subwords(
    table: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of each text's subword rows in ``table``, and its subword count. Long texts are summed in chunks."""
    sums = np.zeros((len(texts), table.shape[1]))
    counts = np.zeros(len(texts))
    chunk_size = _MAX_CHUNK_ELEMENTS // table.shape[1]
    for row_slice in slices_by_weight(byte_lengths(texts), chunk_size):
        data, offsets = _normalize_texts(texts[row_slice])
        for start in range(0, offsets[-1], chunk_size):
            chunk_offsets = np.clip(offsets - start, 0, chunk_size)
            texts_in_chunk = np.flatnonzero(np.diff(chunk_offsets))
            text_indices = row_slice.start + texts_in_chunk
            text_starts = chunk_offsets[texts_in_chunk]
            for buckets in _hash_subwords(data, start, start + chunk_offsets[-1]):
                sums[text_indices] += np.add.reduceat(
                    table.take(buckets, axis=0), text_starts
                )
                counts[text_indices] += np.add.reduceat(
                    buckets != _NO_SUBWORD, text_starts, dtype=np.int32
                )
    return sums, counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _iter_subword_bags(passages: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each passage's distinct subword buckets and their relative frequencies."""
    for row_slice in slices_by_weight(byte_lengths(passages), _MAX_CHUNK_ELEMENTS):
        data, offsets = _normalize_texts(passages[row_slice])
        subwords = _hash_subwords(data, 0, offsets[-1])
        for start, stop in pairwise(offsets):
            passage_subwords = subwords[:, start:stop]
            buckets, counts = np.unique(
                passage_subwords[passage_subwords != _NO_SUBWORD], return_counts=True
            )
            yield buckets, (counts / counts.sum()).astype(np.float32)


def _fit_sgd(
    passages: pa.Array, labels: np.ndarray, n_languages: int, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and weights with per-passage SGD on cross-entropy loss, using linear learning rate decay.

    Embeddings are initialized to zero so that subwords unseen in training contribute nothing to the logits.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((_NO_SUBWORD + 1, settings.dimensions), np.float32)
    weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, n_languages)
    ).astype(np.float32)
    bags = list(_iter_subword_bags(passages))
    example_order = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(settings.epochs)]
    )
    for step, example_index in enumerate(example_order.tolist()):
        buckets, frequencies = bags[example_index]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        gradient = _softmax(mean_embedding @ weights)
        gradient[labels[example_index]] -= 1
        gradient *= settings.learning_rate * (1 - step / len(example_order))
        embeddings[buckets] = bucket_embeddings - frequencies[:, None] * (
            weights @ gradient
        )
        # Normalize this step: every passage updates the weights, and very short ones have large mean embeddings.
        weights -= mean_embedding[:, None] * (
            gradient / (10 + mean_embedding @ mean_embedding)
        )
    return embeddings, weights


def _calibrate(
    model: LanguageModel, passages: list[str], labels: np.ndarray
) -> LanguageModel:
    """Return the model with the logit scaling that maximizes likelihood on held-out passages of varied lengths.

    Targets are smoothed as in Platt scaling, so a sample with no errors does not make the model overconfident.
    """
    excerpts = pa.array(
        [passage[: _PASSAGE_CHARS >> i % 6] for i, passage in enumerate(passages)]
    )
    sums_and_counts = _sum_over_subwords(model.embeddings @ model.weights, excerpts)
    targets = np.eye(len(model.languages))[labels] + 1 / (len(labels) + 1)
    param_grid = product(np.geomspace(0.1, 30, 24), np.geomspace(1, 300, 12))
    candidates = (
        replace(model, sharpness=sharpness, half_evidence=half_evidence)
        for sharpness, half_evidence in param_grid
    )
    return max(
        candidates,
        key=lambda candidate: (
            targets * np.log(candidate.probabilities(*sums_and_counts) + 1e-300)
        ).sum(),
    )
