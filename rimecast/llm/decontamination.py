"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array for each shard, and
binary-searches it for every suffix of every benchmark item. The corpus is read once and is not shuffled.

Words are sequences of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimecast.llm.arrays import (
    expand_ranges,
    merge_spans,
    owners,
    run_offsets,
    rebatch_by_text_size,
)
from rimecast.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    key_by_document,
    stage_to_parquet,
)
from rimecast.llm.suffixes import Matches, SuffixArray
from rimecast.llm.words import SPLIT_ON_PUNCTUATION, split_words

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_PASS = 8 << 20
_SHARD_BYTES = 3 << 20
_SPANS = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "item_id": pa.string()})
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Find where each row of ``docs`` shares ``window`` consecutive words with a benchmark item (item_id, text).

    Returns doc_id, n_words, ``spans`` (half-open word index ranges, each with its item id), ``n_hit`` (the number of
    words in any span), the sorted ``item_ids`` as strings, and ``longest_match`` (the longest exact match, in words).

    An item shorter than the window must match in full. Null and empty texts have no words and match nothing. Items
    that share an id count as one. An item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``.
    Duplicate documents each get a row. A benchmark larger than ``bytes_per_pass`` is searched in multiple passes,
    with the same result.
    """

    def accumulate_coverage(acc: Column, span: Column) -> Column:
        n_new_words = F.greatest(
            span["end"] - F.greatest(span["start"], acc["end"]), F.lit(0)
        )
        return F.struct(
            (acc["n"] + n_new_words).alias("n"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    zero = F.lit(0).cast("long")
    matches_df = _find_contaminated_spans(
        docs, benchmark, window, bytes_per_pass
    ).withColumn("spans", F.sort_array("spans"))
    return matches_df.select(
        F.col("doc.id").alias("doc_id"),
        "n_words",
        "spans",
        F.aggregate(
            "spans", F.struct(zero.alias("n"), zero.alias("end")), accumulate_coverage
        )["n"].alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("spans.item_id"))).alias(
            "item_ids"
        ),
        "longest_match",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Return the rows of ``docs`` with no matches in ``find_contamination``, preserving all columns."""
    contaminated_df = _find_contaminated_spans(
        docs, benchmark, window, bytes_per_pass
    ).where(F.size("spans") > 0)
    return (
        key_by_document(docs)
        .join(
            stage_to_parquet(contaminated_df.select("doc").distinct()),
            "doc",
            "left_anti",
        )
        .select("row.*")
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Find the longest prefix match (n_words, doc_id, doc_word) in the corpus for each item suffix (item_id, item_word).

    Word indices are zero-based. Ties are broken by smallest doc_id (nulls first), then by earliest word. Suffixes
    whose first word is not in the corpus are omitted.
    """
    schema = "item_id string, item_word bigint, n_words bigint, doc_id bigint, doc_word bigint"
    matches_df = reduce(
        DataFrame.unionByName,
        _search_in_passes(
            docs, benchmark, bytes_per_pass, _find_longest_in_partition, schema
        ),
    )
    best_match = F.min(
        F.struct(-F.col("n_words"), "doc_id", "doc_word", "n_words")
    ).alias("best")
    longest_df = matches_df.groupBy("item_id", "item_word").agg(best_match)
    return longest_df.select(
        "item_id", "item_word", "best.n_words", "best.doc_id", "best.doc_word"
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, bytes_per_pass: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least one word")
    spans_field = "spans array<struct<start: bigint, end: bigint, item_id: string>>"
    schema = f"{DOCUMENT_KEY}, n_words bigint, {spans_field}, longest_match bigint"
    first_pass_df, *other_pass_dfs = _search_in_passes(
        docs,
        benchmark,
        bytes_per_pass,
        partial(_find_spans_in_partition, window),
        schema,
    )
    if not other_pass_dfs:
        return first_pass_df
    other_spans_df = (
        reduce(DataFrame.unionByName, other_pass_dfs)
        .select("doc", "longest_match", F.explode("spans").alias("span"))
        .groupBy("doc")
        .agg(
            F.collect_set("span").alias("more_spans"),
            F.max("longest_match").alias("other_match"),
        )
    )
    return first_pass_df.join(other_spans_df, "doc", "left").select(
        "doc",
        "n_words",
        F.concat("spans", F.coalesce("more_spans", F.array())).alias("spans"),
        F.greatest("longest_match", "other_match").alias("longest_match"),
    )


def _search_in_passes(
    docs: DataFrame,
    benchmark: DataFrame,
    max_bytes: int,
    search_fn: Callable,
    schema: str,
) -> list[DataFrame]:
    """Split the benchmark into parts small enough to broadcast, and search all documents once per part."""
    texts_df = docs.select(document_key(), "text")
    sc = docs.sparkSession.sparkContext
    broadcast_parts = (
        sc.broadcast(part.toArrow()) for part in split_benchmark(benchmark, max_bytes)
    )
    return [
        texts_df.mapInArrow(partial(search_fn, part), schema)
        for part in broadcast_parts
    ]


def split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct non-empty items so each part measures at most ``max_bytes`` plus one item."""
    item_id = F.make_valid_utf8(F.col("item_id").cast("string")).alias("item_id")
    items = stage_to_parquet(
        benchmark.select(item_id, "text").where("text != ''").distinct()
    )
    item_bytes, n_parts = F.octet_length(F.concat_ws("", "item_id", "text")), 1
    while True:
        part_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
        part_sizes_df = items.groupBy(part_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_part_bytes = part_sizes_df.agg(F.max("load")).first()[0] or 0
        if largest_part_bytes <= max_bytes:
            return [items.where(part_id == i) for i in range(n_parts)]
        n_parts = math.ceil(n_parts * largest_part_bytes / max_bytes)


class _BenchmarkSuffixes:
    """The suffixes of the benchmark items, one per word position."""

    def __init__(self, items: pa.Table):
        words = split_words(items["text"].combine_chunks(), SPLIT_ON_PUNCTUATION)
        self.ids = items["item_id"].combine_chunks()
        self.codes, self.vocabulary = words.encode()
        self.item = owners(words.text_offsets)
        self.word = np.arange(len(self.codes)) - words.text_offsets[self.item]
        self.item_length = np.diff(words.text_offsets)[self.item]


class _IndexedShard:
    """A shard of documents indexed by a word-level suffix array."""

    def __init__(self, texts: pa.Array, benchmark: _BenchmarkSuffixes):
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        codes, vocabulary = words.encode()
        self.offsets = words.text_offsets
        self.text = owners(words.text_offsets)
        self.suffixes = SuffixArray(
            codes, self.offsets, int(benchmark.item_length.max(initial=1))
        )
        shard_codes = (
            pc.index_in(benchmark.vocabulary, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        self._needles = shard_codes[benchmark.codes]
        self._lengths = benchmark.item_length - benchmark.word

    def search(self) -> Iterator[Matches]:
        return self.suffixes.search(
            self._needles, np.arange(len(self._needles)), self._lengths
        )

    def positions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the distinct start positions of same-length matches, whose ranges are either equal or disjoint."""
        low, first_indices = np.unique(low, return_index=True)
        return self.suffixes.order[expand_ranges(low, high[first_indices] - low)]


def _find_spans_in_partition(
    window: int, items: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    benchmark = _BenchmarkSuffixes(items.value)
    min_lengths = np.minimum(window, benchmark.item_length)
    for batch in rebatch_by_text_size(batches, _SHARD_BYTES):
        shard = _IndexedShard(batch["text"], benchmark)
        spans = [[] for _ in range(len(batch))]
        longest = np.zeros(len(batch), np.int64)
        for length, suffixes, low, high in shard.search():
            is_long_enough = min_lengths[suffixes] <= length
            longest[
                shard.text[shard.positions(low[is_long_enough], high[is_long_enough])]
            ] = length
            window_matches = np.flatnonzero(min_lengths[suffixes] == length)
            item_indices = benchmark.item[suffixes[window_matches]]
            for run_start, run_end in pairwise(run_offsets(item_indices)):
                starts = shard.positions(
                    low[window_matches[run_start:run_end]],
                    high[window_matches[run_start:run_end]],
                )
                for text_index, start, end in _merge_window_spans(
                    shard, starts, length
                ):
                    spans[text_index].append(
                        (start, end, benchmark.ids[item_indices[run_start]].as_py())
                    )
        columns = {
            "n_words": np.diff(shard.offsets),
            "spans": pa.array(spans, _SPANS),
            "longest_match": longest,
        }
        yield pa.record_batch({"doc": batch["doc"], **columns})


def _merge_window_spans(
    shard: _IndexedShard, positions: np.ndarray, length: int
) -> list[list[int]]:
    """Merge matched windows into contiguous spans of [text index, start word, exclusive end word]."""
    text_indices = shard.text[positions]
    starts = positions - shard.offsets[text_indices]
    return np.column_stack(merge_spans(text_indices, starts, starts + length)).tolist()


def _find_longest_in_partition(
    items: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    benchmark = _BenchmarkSuffixes(items.value)
    best_lengths = np.ones(len(benchmark.codes), np.int64)
    for batch in rebatch_by_text_size(batches, _SHARD_BYTES):
        batch = batch.take(
            pc.array_sort_indices(batch["doc"].field("id"), null_placement="at_start")
        )
        shard = _IndexedShard(batch["text"], benchmark)
        longest = np.zeros_like(best_lengths)
        positions = np.zeros_like(best_lengths)
        for length, suffixes, low, high in shard.search():
            unique_low, first_indices, inverse = np.unique(
                low, return_index=True, return_inverse=True
            )
            range_sizes = high[first_indices] - unique_low
            earliest = np.minimum.reduceat(
                shard.positions(low, high), np.cumsum(range_sizes) - range_sizes
            )
            longest[suffixes], positions[suffixes] = length, earliest[inverse]
        candidates = np.flatnonzero(longest >= best_lengths)
        best_lengths[candidates] = longest[candidates]
        text_indices = shard.text[positions[candidates]]
        yield pa.record_batch(
            {
                "item_id": benchmark.ids.take(benchmark.item[candidates]),
                "item_word": benchmark.word[candidates],
                "n_words": longest[candidates],
                "doc_id": batch["doc"].field("id").take(text_indices),
                "doc_word": positions[candidates] - shard.offsets[text_indices],
            }
        )
