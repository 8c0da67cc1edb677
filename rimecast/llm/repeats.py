"""Exact substring deduplication across a corpus using distributed prefix-free parsing.

Equal substrings share their first trigger, so the corpus's suffix order can be partitioned into one bucket per trigger.

1. Tasks parse their documents and emit only context hashes and positions. Triggers that occur once are filtered out.
2. A context that occurs more than once is marked as a duplicate in full, and later steps use one representative
   occurrence. The cost for highly repetitive text therefore scales with its dictionary size rather than its length.
3. For a trigger with multiple distinct contexts, a task sorts their suffixes and compares adjacent ones.
4. A skewed trigger with too many distinct contexts for one task is partitioned by substring, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimecast.llm.arrays import (
    as_bytes,
    flatten_lists,
    hash_slices,
    list_array,
    merge_spans,
    lengths_to_offsets,
    owners,
    rebatch_by_text_size,
)
from rimecast.llm.frames import DOCUMENT_KEY, document_key, stage_to_parquet
from rimecast.llm.phrases import Parser
from rimecast.operators.lookup import sort_merge_join

LENGTH, MAX_BUCKET = 200, 2000
_CHUNK_BYTES = 2 << 20
_CONTEXT_BATCH_SIZE = 2000
_SPAN_SCHEMA = f"{DOCUMENT_KEY}, start int, end int"


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Remove duplicate substrings, returning one (doc_id, n_bytes, spans, kept) row per input row.

    ``spans`` lists the removed (start, end) byte ranges and ``kept`` holds the remaining bytes. A byte is removed if it
    lies in a substring of ``length`` UTF-8 bytes that also occurs elsewhere in the same or another document. All
    occurrences are removed, including overlapping ones, and a span boundary may split a multi-byte character.

    Null text is treated as empty, identical rows count as duplicates of each other, and ids may be null. Contexts are
    identified by 128 hash bits. ``max_bucket`` limits the number of contexts a task sorts per trigger and does not
    affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least one byte")
    parser = Parser(length)
    texts_df = docs.select(document_key(), "text")
    parsed_df = stage_to_parquet(
        texts_df.mapInArrow(
            partial(_parse_partition, parser),
            f"{_SPAN_SCHEMA}, trigger bigint, context bigint",
        )
    )
    repeated_triggers_df = stage_to_parquet(
        parsed_df.groupBy("trigger").count().where("count > 1").select("trigger")
    )
    parsed_df = stage_to_parquet(
        parsed_df.join(repeated_triggers_df, "trigger", "left_semi")
    )

    representative = F.min(F.struct("doc", "start", "end")).alias("example")
    contexts_df = stage_to_parquet(
        parsed_df.groupBy("context", "trigger").agg(
            F.count("*").alias("copies"), representative
        )
    )
    duplicates_df = sort_merge_join(
        parsed_df, contexts_df.where("copies > 1"), ["context", "trigger"], "left_semi"
    )
    duplicates_df = stage_to_parquet(_merge_spans_by_window(duplicates_df, length))

    buckets_df = contexts_df.groupBy("trigger").agg(
        F.count("*").alias("size"), F.min("copies").alias("fewest")
    )
    buckets_df = stage_to_parquet(buckets_df.where("size > 1 AND fewest = 1"))
    small_df = buckets_df.where(F.col("size") <= max_bucket)
    skewed_df = buckets_df.where(F.col("size") > max_bucket)
    by_trigger_df = (
        _attach_context_bytes(contexts_df, small_df, texts_df)
        .repartition("trigger")
        .sortWithinPartitions("trigger")
    )
    spans_df = duplicates_df.unionByName(
        by_trigger_df.mapInArrow(
            partial(_find_repeats_by_sorting, parser), _SPAN_SCHEMA
        )
    )
    if not skewed_df.isEmpty():
        spans_df = spans_df.unionByName(
            _find_repeats_by_counting(
                _attach_context_bytes(contexts_df, skewed_df, texts_df), length
            )
        )

    doc_spans_df = (
        _merge_spans_by_window(spans_df, length)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    output_schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return texts_df.join(doc_spans_df, "doc", "left").mapInArrow(
        _remove_spans, output_schema
    )


def _merge_spans_by_window(spans_df: DataFrame, length: int) -> DataFrame:
    """Merge spans that start in the same window of ``length`` bytes.

    These spans always overlap, and merging them bounds the number of spans per document.
    """
    grouped = spans_df.groupBy("doc", F.floor(F.col("start") / length).alias("stretch"))
    return grouped.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "stretch"
    )


def _parse_partition(
    parser: Parser, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        texts = as_bytes(batch["text"])
        data = b"".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        row_indices, trigger_starts, starts, ends = parser.contexts(data, offsets)
        yield pa.record_batch(
            {
                **_span_columns(
                    batch["doc"].take(row_indices),
                    starts - offsets[row_indices],
                    ends - offsets[row_indices],
                ),
                "trigger": hash_slices(
                    data, trigger_starts, trigger_starts + parser.window
                ).view(np.int64),
                "context": hash_slices(data, starts, ends).view(np.int64),
            }
        )


def _span_columns(doc_keys: pa.Array, starts: np.ndarray, ends: np.ndarray) -> dict:
    return {
        "doc": doc_keys,
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }


def _attach_context_bytes(
    contexts_df: DataFrame, buckets_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Return the representative occurrence and bytes of each context whose trigger is in ``buckets_df``."""
    examples_df = contexts_df.join(buckets_df, "trigger", "left_semi").select(
        "trigger", "example.*"
    )
    doc_spans_df = examples_df.groupBy("doc").agg(
        F.collect_list(F.struct("trigger", "start", "end")).alias("wanted")
    )
    output_schema = f"{DOCUMENT_KEY}, trigger bigint, start int, bytes binary"
    return texts_df.join(doc_spans_df, "doc").mapInArrow(
        _extract_context_bytes, output_schema
    )


def _extract_context_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        # All representatives for a given text come from one document, so equal texts here are duplicate rows.
        batch = batch.take(
            np.unique(batch["doc"].field("digest"), return_index=True)[1]
        )
        texts, (spans, offsets) = as_bytes(batch["text"]), flatten_lists(
            batch["wanted"]
        )
        row_indices, (triggers, starts, ends) = owners(offsets), spans.flatten()
        contexts = [
            texts[i][start:end]
            for i, start, end in np.column_stack([row_indices, starts, ends]).tolist()
        ]
        columns = {
            "trigger": triggers,
            "start": starts,
            "bytes": pa.array(contexts, pa.binary()),
        }
        yield pa.record_batch({"doc": batch["doc"].take(row_indices), **columns})


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows already sorted by trigger into batches of a few thousand without splitting a bucket."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > _CONTEXT_BATCH_SIZE:
            triggers = pending["trigger"].to_numpy()
            split_index = np.searchsorted(
                triggers, triggers[_CONTEXT_BATCH_SIZE], "right"
            )
            if split_index == len(pending):
                break
            yield pending[:split_index]
            pending = pending[split_index:]
    if pending:
        yield pending


def _find_repeats_by_sorting(
    parser: Parser, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_bucket(batches):
        suffix_order = parser.corpus_order(batch["bytes"].to_pylist())
        is_duplicate = suffix_order.repeats_previous | np.roll(
            suffix_order.repeats_previous, -1
        )
        offsets = suffix_order.offset[is_duplicate]
        row_indices, starts, ends = merge_spans(
            suffix_order.context[is_duplicate], offsets, offsets + parser.length
        )
        base_offsets = batch["start"].to_numpy()[row_indices]
        yield pa.record_batch(
            _span_columns(
                batch["doc"].take(row_indices),
                base_offsets + starts,
                base_offsets + ends,
            )
        )


def _find_repeats_by_counting(contexts_df: DataFrame, length: int) -> DataFrame:
    """Return the spans of substrings shared between contexts, using a distributed count by substring hash."""
    offset = F.col("offset")
    substrings_df = stage_to_parquet(
        contexts_df.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length("bytes") - length))
        ).select(
            "doc",
            (F.col("start") + offset).alias("start"),
            "trigger",
            F.xxhash64(F.substring("bytes", offset + 1, length)).alias("string"),
        )
    )
    duplicate_keys_df = stage_to_parquet(
        substrings_df.groupBy("string", "trigger").count().where("count > 1")
    )
    duplicates_df = substrings_df.join(
        duplicate_keys_df, ["string", "trigger"], "left_semi"
    )
    return duplicates_df.select("doc", "start", (F.col("start") + length).alias("end"))


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        texts, (spans, offsets) = as_bytes(batch["text"]), flatten_lists(batch["spans"])
        row_indices, starts, ends = merge_spans(
            owners(offsets), *(col.to_numpy() for col in spans.flatten())
        )
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        deduplicated_texts = [
            b"".join(
                text[a:b]
                for a, b in zip([0, *ends[low:high]], [*starts[low:high], len(text)])
            )
            for text, low, high in zip(texts, offsets, offsets[1:])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc"].field("id"),
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": list_array(
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                    offsets,
                ),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )
