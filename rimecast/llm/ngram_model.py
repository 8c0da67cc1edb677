"""Document scoring with an n-gram model whose quantised counts are stored in a log-frequency Bloom filter.

Texts are tokenised once into *blocks*. Counts are pre-aggregated per block, so each block emits each distinct n-gram
once and a very frequent word costs no more to shuffle than a rare one. Its shard still receives rows from every block,
so tasks stream those rows and keep only the shard itself in memory. The filter is broadcast if it is within a size
limit. A larger one stays sharded and gives the same scores. Lookups for the training blocks are resolved as each shard
is built, so their n-grams are shuffled only once. Other blocks send lookup requests to the shards.

Texts are split on ASCII whitespace, with A-Z lowercased. Each text gets one end token, which also serves as the history
of a text's first word. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimecast.llm.arrays import (
    GOLDEN_RATIO_64,
    as_bytes,
    byte_lengths,
    expand_ranges,
    lengths_to_offsets,
    run_offsets,
    mix64,
    iter_sorted_groups,
    rebatch_by_text_size,
)
from rimecast.llm.bloom import Codebook, build_shard, probe_levels, get_shard_ids
from rimecast.llm.frames import stage_to_parquet
from rimecast.llm.words import SPLIT_ON_WHITESPACE, split_words

MAX_BROADCAST_BYTES = 64 << 20
_BLOCK_BYTES = 4 << 20
_END_TOKEN = b""

_COUNTS_SCHEMA = "shard bigint, keys binary, counts binary, block bigint"
# A row holds either a shard or that shard's lookup results for one block.
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        **dict.fromkeys(("bits", "keys", "counts", "values"), pa.binary()),
    }
)


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters of an n-gram model.

    Each order's relative frequency is interpolated with the next lower order's estimate (Jelinek-Mercer). Its weight
    approaches ``weight`` as the history count grows, and is half of that at ``half_trust`` occurrences. Unigrams are
    smoothed by adding ``pseudo_count``. Every n-gram is stored unless ``min_count`` is raised: higher-order n-grams
    below it are then treated as unseen, and their probability mass is lost. Counts are quantised on a log scale with
    the given ``base``.
    """

    order: int = 3
    min_count: int = 1
    base: float = 2.0
    weight: float = 0.4
    half_trust: float = 20.0
    pseudo_count: float = 0.1
    tokens_per_shard: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            min(self.order, self.min_count, self.tokens_per_shard) < 1
            or min(self.half_trust, self.pseudo_count) <= 0
        ):
            raise ValueError(
                "order, min_count, tokens_per_shard, half_trust and pseudo_count must be positive"
            )
        if self.base < 1.2 or not 0 <= self.weight < 1:
            raise ValueError(
                "base must be at least 1.2, and weight at least 0 and below 1"
            )

    def codebook(self, order: int) -> Codebook:
        return Codebook(1 if order == 1 else self.min_count, self.base)


@dataclass(frozen=True)
class NgramModel:
    """A trained model, with one table of Bloom filter shards per order. The unigram table also stores exact counts.

    If ``answered`` is set, ``levels`` holds the precomputed lookup results for those blocks, one table per order.
    """

    settings: NgramSettings
    n_tokens: int
    n_distinct: int
    n_shards: int
    tables: tuple[DataFrame, ...]
    answered: DataFrame | None = None
    levels: tuple[DataFrame, ...] = ()


def tokenize(docs: DataFrame, held_out: Column | bool = False) -> DataFrame:
    """Tokenise documents into blocks. Documents where ``held_out`` is true are scored but excluded from training."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.lit(held_out).eqNullSafe(True).alias("held_out"),
        "text",
    )
    schema = (
        "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, "
        "n_tokens bigint, n_learned bigint, words binary, codes binary"
    )
    return stage_to_parquet(
        texts.mapInArrow(_tokenize_partition, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def train_ngram_model(
    blocks: DataFrame, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Train a model on the n-gram counts of all documents that are not held out. Rows are not deduplicated."""
    n_tokens = _sum_column(blocks, "n_learned")
    n_shards = 1 + n_tokens // settings.tokens_per_shard
    precompute_lookups = _lookup_tasks_per_shard(blocks, n_shards, settings) == 1
    # Precomputing lookups takes a second pass over a shard's rows. They are duplicated only after the shuffle.
    shard_outputs = [
        stage_to_parquet(
            blocks.mapInArrow(
                partial(_count_ngrams, order, n_shards, precompute_lookups),
                _COUNTS_SCHEMA,
            )
            .repartition("shard")
            .withColumn("turn", F.explode(F.lit([0, 1] if precompute_lookups else [0])))
            .sortWithinPartitions("shard", "turn")
            .mapInArrow(
                partial(_build_partition_shards, order, settings),
                from_arrow_schema(_SHARD_SCHEMA),
            )
            .withColumns(
                {
                    "n_bytes": F.length("bits"),
                    "n_keys": (F.length("keys") / 8).cast("long"),
                }
            )
        )
        for order in range(1, settings.order + 1)
    ]
    tables = tuple(
        df.where("block IS NULL").drop("block", "values") for df in shard_outputs
    )
    model = NgramModel(
        settings, n_tokens, _sum_column(tables[0], "n_keys"), n_shards, tables
    )
    if not precompute_lookups:
        return model
    return replace(
        model,
        answered=blocks,
        levels=tuple(df.where("block IS NOT NULL") for df in shard_outputs),
    )


def score_documents(
    blocks: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return doc_id, held_out, n_tokens, n_known, base_score and score for each document.

    ``score`` is the model's log10 probability of the whole text, using only Bloom filter lookups. ``base_score`` is the
    log10 probability under an additively smoothed unigram model with exact counts, and ``n_known`` is the number of
    in-vocabulary tokens. A null or blank text consists of just the end token. Every row is scored regardless of its id.
    A model trained on no text gives a score of 0.
    """
    lookup_in_shards = partial(
        _consult,
        blocks,
        model,
        _lookup_tasks_per_shard(blocks, model.n_shards, model.settings),
    )
    lookup_results = {"exact": lookup_in_shards(1, _lookup_exact_counts)}
    filter_broadcasts = None
    if (
        sum(_sum_column(table, "n_bytes") for table in model.tables)
        <= max_broadcast_bytes
    ):
        filter_broadcasts = [
            blocks.sparkSession.sparkContext.broadcast(
                _collect_filter(table, model.n_shards)
            )
            for table in model.tables
        ]
    elif blocks is model.answered:
        lookup_results |= {
            f"levels_{order}": _group_lookups_by_block(levels)
            for order, levels in enumerate(model.levels, 1)
        }
    else:
        lookup_results |= {
            f"levels_{order}": lookup_in_shards(order, _lookup_shard_levels)
            for order in range(1, len(model.tables) + 1)
        }
    for name, table in lookup_results.items():
        blocks = blocks.join(table.toDF("block", name), "block", "left")
    unigram_mass = model.n_tokens + model.settings.pseudo_count * (model.n_distinct + 1)
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    return blocks.mapInArrow(
        partial(_score_partition, model.settings, unigram_mass, filter_broadcasts),
        schema,
    )


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _lookup_tasks_per_shard(
    blocks: DataFrame, n_shards: int, settings: NgramSettings
) -> int:
    """Return the number of tasks needed per shard to serve the blocks' lookup requests."""
    return 1 + _sum_column(blocks, "n_tokens") // (
        2 * n_shards * settings.tokens_per_shard
    )


def _tokenize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches, _BLOCK_BYTES):
        words = split_words(chunk["text"], SPLIT_ON_WHITESPACE)
        codes, vocabulary = words.encode()
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, [*as_bytes(vocabulary), _END_TOKEN]), np.uint64
        )
        hashes, sorted_code = np.unique(hashes, return_inverse=True)
        codes = sorted_code.astype(np.int32)[
            np.insert(codes, words.text_offsets[1:], len(vocabulary))
        ]
        lengths = np.diff(words.text_offsets) + 1
        held_out = np.array(chunk["held_out"])
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "held_out": [held_out],
                "lengths": [lengths],
                "n_tokens": [len(codes)],
                "n_learned": [lengths[~held_out].sum()],
                "words": [hashes.tobytes()],
                "codes": [codes.view(np.uint8).reshape(-1, 4).T.tobytes()],
            }
        )


class _TokenBlock:
    """One dictionary-encoded row of the blocks table: sorted word hashes, and each token as an index into them.

    The indices use byte stream split encoding (all first bytes, then all second bytes, and so on), so the high bytes
    compress to almost nothing.
    """

    def __init__(self, row: pa.RecordBatch):
        self.row = row
        self.held_out = np.array(row["held_out"].flatten())
        self.lengths = np.array(row["lengths"].flatten())
        self.words = _unpack(row["words"], np.uint64)
        self.codes = (
            _unpack(row["codes"], np.uint8).reshape(4, -1).T.ravel().view(np.int32)
        )

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each order from 1 up, the key of the n-gram ending at each token and whether it fits its text."""
        keys = tokens = self.words[self.codes]
        remaining_history = expand_ranges(np.ones_like(self.lengths), self.lengths)
        while True:
            yield keys, remaining_history >= 0
            keys = mix64(np.roll(keys, 1) * GOLDEN_RATIO_64 + tokens)
            remaining_history = remaining_history - 1

    def ngrams_of(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        return next(islice(self.ngrams(), order - 1, None))


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenBlock]:
    return (
        _TokenBlock(batch.slice(row_idx, 1))
        for batch in batches
        for row_idx in range(len(batch))
    )


def _unpack(packed: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _pack_by_shard(n_shards: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack arrays into one row per shard. The arrays must already be sorted by ``keys``."""
    shard_ids = get_shard_ids(columns["keys"], n_shards)
    offsets = run_offsets(shard_ids)
    packed = {
        name: pa.array(
            [values[start:stop].tobytes() for start, stop in pairwise(offsets)],
            pa.binary(),
        )
        for name, values in columns.items()
    }
    return {"shard": pa.array(shard_ids[offsets[:-1]]), **packed}


def _count_ngrams(
    order: int, n_shards: int, asking: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each block's training n-grams. If ``asking`` is set, emit its other n-grams with count 0 for lookup."""
    for block in _iter_blocks(batches):
        ngrams, in_bounds = block.ngrams_of(order)
        is_training = in_bounds & np.repeat(~block.held_out, block.lengths)
        keys, counts = np.unique(
            ngrams if asking else ngrams[is_training], return_counts=True
        )
        if asking:
            excluded_keys, excluded_counts = np.unique(
                ngrams[~is_training], return_counts=True
            )
            counts[np.searchsorted(keys, excluded_keys)] -= excluded_counts
        packed = _pack_by_shard(n_shards, keys=keys, counts=counts.astype(np.int32))
        yield pa.record_batch(
            {**packed, "block": pa.repeat(block.row["block"][0], len(packed["shard"]))}
        )


def _build_partition_shards(
    order: int, settings: NgramSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in iter_sorted_groups(batches, "shard"):
        passes = iter_sorted_groups(shard_batches, "turn")
        shard_row = _build_shard_row(shard, order, settings, next(passes)[1])
        yield shard_row
        for _, request_batches in passes:
            for requests in request_batches:
                yield pa.RecordBatch.from_pylist(
                    _lookup_batch(
                        _lookup_shard_levels, shard_row, requests
                    ).to_pylist(),
                    _SHARD_SCHEMA,
                )


def _build_shard_row(
    shard: int, order: int, settings: NgramSettings, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    """Build the row for one shard, or return an empty batch if the shard has no training n-grams."""
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        batch_counts = _unpack(batch["counts"], np.int32)
        keys, key_idx = np.unique(
            np.append(keys, _unpack(batch["keys"], np.uint64)[batch_counts > 0]),
            return_inverse=True,
        )
        counts = np.bincount(
            key_idx, np.append(counts, batch_counts[batch_counts > 0])
        ).astype(np.int64)
    bits = build_shard(keys, settings.codebook(order).levels(counts))
    exact_payload = (keys.tobytes(), counts.tobytes()) if order == 1 else (b"", b"")
    row = {
        "shard": shard,
        "bits": bits.tobytes(),
        "keys": exact_payload[0],
        "counts": exact_payload[1],
    }
    return pa.RecordBatch.from_pylist([row] if len(keys) else [], _SHARD_SCHEMA)


def _collect_filter(table: DataFrame, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect one order's shards to the driver, returning their concatenated 64-bit words and their offsets."""
    bits_by_shard = dict(table.select("shard", "bits").collect())
    shards = [
        np.frombuffer(bits_by_shard.get(shard, bytes(8)), np.uint64)
        for shard in range(n_shards)
    ]
    return np.concatenate(shards), lengths_to_offsets(
        [len(filter_words) for filter_words in shards]
    )


def _consult(
    blocks: DataFrame, model: NgramModel, lanes: int, order: int, look_up: Callable
) -> DataFrame:
    """Look up each block's distinct n-grams in their shards, and return the results per block in sorted key order.

    Blocks are salted into ``lanes`` buckets and each shard is replicated to all of them, so that a small model can
    score a large corpus.
    """
    requests = blocks.mapInArrow(
        partial(_emit_lookup_requests, order, model.n_shards),
        "shard bigint, keys binary, block bigint",
    )
    requests = requests.withColumn("lane", F.pmod(F.hash("block"), F.lit(lanes)))
    shards = model.tables[order - 1].withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    )
    lookup_results = (
        shards.unionByName(requests, allowMissingColumns=True)
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", F.asc_nulls_first("block"))
        .mapInArrow(
            partial(_resolve_lookup_requests, look_up),
            "block bigint, shard bigint, values binary",
        )
    )
    return _group_lookups_by_block(lookup_results)


def _group_lookups_by_block(answered: DataFrame) -> DataFrame:
    sorted_values = F.sort_array(F.collect_list(F.struct("shard", "values")))["values"]
    return stage_to_parquet(
        answered.groupBy("block").agg(sorted_values.alias("values"))
    )


def _emit_lookup_requests(
    order: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        keys = (
            block.words
            if order == 1
            else np.unique(block.ngrams_of(order)[0], return_counts=True)[0]
        )
        packed = _pack_by_shard(n_shards, keys=keys)
        yield pa.record_batch(
            {**packed, "block": pa.repeat(block.row["block"][0], len(packed["shard"]))}
        )


def _resolve_lookup_requests(
    look_up: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve requests per shard. The shard's row has a null block and comes first; an empty shard has no row."""
    for _, shard_batches in iter_sorted_groups(batches, "shard"):
        first_batch = next(shard_batches)
        shard = first_batch[: min(1, first_batch["block"].null_count)]
        for batch in chain([first_batch], shard_batches):
            yield _lookup_batch(look_up, shard, batch[batch["block"].null_count :])


def _lookup_batch(
    look_up: Callable, shard: pa.RecordBatch, requests: pa.RecordBatch
) -> pa.RecordBatch:
    results = look_up(shard, _unpack(requests["keys"], np.uint64))
    offsets = lengths_to_offsets(byte_lengths(requests["keys"]) // 8)
    values = pa.array(
        [results[start:stop].tobytes() for start, stop in pairwise(offsets)],
        pa.binary(),
    )
    return requests.select(["block", "shard"]).append_column("values", values)


def _lookup_exact_counts(shard: pa.RecordBatch, keys: np.ndarray) -> np.ndarray:
    if not len(shard):
        return np.zeros(len(keys), np.int64)
    shard_keys = _unpack(shard["keys"], np.uint64)
    key_idx = np.searchsorted(shard_keys, keys).clip(max=len(shard_keys) - 1)
    return _unpack(shard["counts"], np.int64)[key_idx] * (shard_keys[key_idx] == keys)


def _lookup_shard_levels(shard: pa.RecordBatch, keys: np.ndarray) -> np.ndarray:
    filter_words = (
        _unpack(shard["bits"], np.uint64) if len(shard) else np.zeros(1, np.uint64)
    )
    return probe_levels(filter_words, np.array([0, len(filter_words)]), keys)


def _score_partition(
    settings: NgramSettings,
    unigram_mass: float,
    shared: list[Broadcast] | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        doc_starts = lengths_to_offsets(block.lengths)[:-1]
        exact_counts = _unpack(block.row["exact"].flatten(), np.int64)
        unigram_log_probs = np.log10(
            (exact_counts + settings.pseudo_count) / unigram_mass
        )
        yield pa.record_batch(
            {
                "doc_id": block.row["doc_ids"].flatten(),
                "held_out": block.held_out,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(
                    (exact_counts > 0)[block.codes], doc_starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    unigram_log_probs[block.codes], doc_starts
                ),
                "score": np.add.reduceat(
                    np.log10(
                        _token_probabilities(block, settings, unigram_mass, shared)
                    ),
                    doc_starts,
                ),
            }
        )


def _token_probabilities(
    block: _TokenBlock,
    settings: NgramSettings,
    unigram_mass: float,
    shared: list[Broadcast] | None,
) -> np.ndarray:
    """Return the smoothed probability of each token given its history."""

    def lookup_counts(
        order: int, keys: np.ndarray, indices: np.ndarray | slice
    ) -> np.ndarray:
        if shared:
            levels = probe_levels(*shared[order - 1].value, keys[indices])
        else:
            lookup_results = _unpack(block.row[f"levels_{order}"].flatten(), np.uint8)
            levels = lookup_results[np.unique(keys, return_inverse=True)[1][indices]]
        return settings.codebook(order).counts(levels)

    counts = lookup_counts(1, block.words, slice(None))[block.codes]
    probs = np.minimum((counts + settings.pseudo_count) / unigram_mass, 1)
    for order, (keys, in_bounds) in enumerate(
        islice(block.ngrams(), 1, settings.order), 2
    ):
        # An n-gram's count is bounded by those of its two (n-1)-grams, which saves probes and reduces false positives.
        history_counts = np.roll(counts, 1) * in_bounds
        upper_bound = np.minimum(history_counts, counts)
        candidates = np.flatnonzero(upper_bound)
        counts = np.zeros(len(keys))
        counts[candidates] = np.minimum(
            lookup_counts(order, keys, candidates), upper_bound[candidates]
        )
        weight_per_count = settings.weight / (history_counts + settings.half_trust)
        probs += weight_per_count * (counts - history_counts * probs)
    return probs
