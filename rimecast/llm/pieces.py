"""SentencePiece encoding and decoding by suffix-array matching.

Each task concatenates the distinct words in a batch of texts and indexes them with a suffix array. A binary search for
each vocabulary piece finds its occurrences, which form the edges of a lattice. Edges are sorted by position and relaxed
from left to right: a unigram model selects the highest-scoring path, and a BPE model selects the unique path whose
adjacent pieces are all compatible. The lattice splits into independent *segments* at boundaries that no edge crosses.
All segments are relaxed together, so text without spaces is vectorised too. Token ids match those of the SentencePiece
library, which is used only to load the model and normalise text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimecast.llm.arrays import (
    binary_array,
    expand_ranges,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    slices_by_weight,
    run_offsets,
    stable_sort,
    rebatch_by_text_size,
)
from rimecast.llm.piece_model import (
    SPACE_MARKER,
    AdjacencyCache,
    PieceModel,
    code_points,
)
from rimecast.llm.suffixes import SuffixArray

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20
_BATCH_BYTES = 4 << 20
_MAX_BATCH_TOKENS = 1 << 20
_VECTORIZED_POSITIONS = 256
# Each byte that is not valid UTF-8 decodes to one replacement character.
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenise ``docs``, returning one (doc_id, token_ids, round_trip) row per input row.

    ``round_trip`` indicates whether decoding the ids reproduces the text. It is false only when normalisation is lossy,
    as with a literal space marker (U+2581) or an invalid UTF-8 byte, which becomes a replacement character. Null text
    yields null ids and empty text yields an empty list; both count as successful round trips.

    No BOS or EOS token is added. Control token names are treated as ordinary text, while the model's user-defined
    symbols are never split. The model defaults to ``DEFAULT_MODEL`` in the directory given by TOKENIZER_DIR.
    """
    encode = partial(_encode_partition, _broadcast_model(docs, model_path))
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        encode, "doc_id bigint, token_ids array<int>, round_trip boolean"
    )


def decode_documents(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode (doc_id, token_ids) rows into (doc_id, text) rows.

    A null list decodes to null. Control tokens are skipped, and null or out-of-range ids map to the unknown token.
    """
    decode = partial(_decode_partition, _broadcast_model(encoded_df, model_path))
    token_ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return token_ids_df.mapInArrow(decode, "doc_id bigint, text string")


def _broadcast_model(df: DataFrame, model_path: str | None) -> Broadcast:
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a SentencePiece model")
    return df.sparkSession.sparkContext.broadcast(path.read_bytes())


def _encode_partition(
    serialized: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = Codec(serialized.value)
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        raw_texts = batch["text"].cast(pa.large_binary())
        ids = codec.encode(
            [
                None if data is None else _decode_utf8(data)
                for data in raw_texts.to_pylist()
            ]
        )
        round_trip = pc.equal(
            pa.array(codec.decode(ids), raw_texts.type), raw_texts
        ).fill_null(True)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": ids, "round_trip": round_trip}
        )


def _decode_partition(
    serialized: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = Codec(serialized.value)
    for batch in batches:
        for row_slice in slices_by_weight(
            np.diff(flatten_lists(batch["token_ids"])[1]), _MAX_BATCH_TOKENS
        ):
            texts = pa.array(codec.decode(batch["token_ids"][row_slice]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "text": texts})


class Codec:
    """Per-task SentencePiece batch encoder and decoder."""

    def __init__(self, serialized: bytes):
        self._model = PieceModel(serialized)
        self._adjacency = AdjacencyCache(self._model)
        self._surfaces = pa.array(self._model.surfaces, pa.large_binary())
        # An unknown piece spans one character.
        self._spans = self._model.lengths.clip(min=1)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        normalized = [
            self._model.normalize(text).encode() if text else b"" for text in texts
        ]
        data = b"".join(normalized)
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        word_offsets = _word_offsets(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(
            offsets, ids_by_word.values, mask=pa.array([text is None for text in texts])
        )

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        model, (ids, offsets) = self._model, flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, model.unknown)
        joined = pc.binary_join(
            list_array(self._surfaces.take(ids), offsets),
            pa.scalar(b"", pa.large_binary()),
        )
        return [
            _decode_utf8(data[self._added_spaces(ids[start:end]) :]) if valid else None
            for data, (start, end), valid in zip(
                joined.to_pylist(), pairwise(offsets), id_lists.is_valid().to_pylist()
            )
        ]

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces in the decoded text that were added by normalisation."""
        model, count = self._model, 0
        for token_id in filter(
            model.surfaces.__getitem__,
            ids if model.adds_space or model.trims_spaces else [],
        ):
            piece = model.pieces.get(token_id, "")
            count += piece.startswith(SPACE_MARKER)
            if piece != SPACE_MARKER or not model.trims_spaces:
                break
        return count

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word."""
        data = b"".join(words.to_numpy(zero_copy_only=False))
        lengths = pc.utf8_length(words.view(pa.large_string())).to_numpy()
        offsets = lengths_to_offsets(lengths)
        positions, pieces = self._edges(code_points(data.decode()), offsets)
        if self._model.is_bpe and self._model.reserved:
            is_allowed = _allowed_bpe_edges(
                positions, self._spans[pieces], np.isin(pieces, self._model.reserved)
            )
            positions = positions[is_allowed]
            pieces = pieces[is_allowed]
        segment_lengths = _segment_lengths(positions, self._spans[pieces], offsets[-1])
        index_in_segment = expand_ranges(
            np.zeros_like(segment_lengths), segment_lengths
        ).astype(np.int32)
        last_piece = self._relax(positions, pieces, index_in_segment)

        is_piece_end = np.zeros(len(index_in_segment), bool)
        cursor = np.cumsum(segment_lengths) - 1
        while len(cursor):
            is_piece_end[cursor] = True
            span = self._spans[last_piece[cursor]]
            cursor = (cursor - span)[index_in_segment[cursor] >= span]

        token_counts = is_piece_end.astype(np.int64)
        is_unknown = is_piece_end & (last_piece == self._model.unknown)
        if self._model.byte_ids is None:
            follows_unknown = np.roll(is_unknown, 1)
            follows_unknown[offsets[:-1]] = False
            token_counts[is_unknown & follows_unknown] = 0
            ids = np.repeat(last_piece, token_counts)
        else:
            raw = np.frombuffer(data, np.uint8)
            character_offsets = np.append(
                np.flatnonzero((raw & 0xC0) != 0x80), len(raw)
            )
            token_counts[is_unknown] = np.diff(character_offsets)[is_unknown]
            ids = np.repeat(last_piece, token_counts)
            fallback_bytes = raw[
                expand_ranges(
                    character_offsets[:-1][is_unknown], token_counts[is_unknown]
                )
            ]
            ids[ids == self._model.unknown] = self._model.byte_ids[fallback_bytes]
        return list_array(ids, lengths_to_offsets(token_counts)[offsets])

    def _edges(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lattice edges as (positions, piece ids), one per vocabulary match or unknown character."""
        model = self._model
        in_batch = np.bincount(characters, minlength=model.characters.max() + 1) > 0
        symbol_by_char = np.where(
            in_batch, np.cumsum(in_batch) - 1, in_batch.sum()
        ).astype(np.int32)
        index = SuffixArray(
            symbol_by_char[characters], offsets, int(model.lengths.max())
        )

        positions = [
            np.flatnonzero(~np.isin(characters, model.alphabet)).astype(np.int32)
        ]
        pieces = [np.full(len(positions[0]), model.unknown, np.int32)]
        for length, matched, low, high in index.search(
            symbol_by_char[model.characters], model.starts, model.lengths
        ):
            is_full_match = model.lengths[matched] == length
            match_counts = (high - low)[is_full_match]
            positions.append(
                index.order[expand_ranges(low[is_full_match], match_counts)].astype(
                    np.int32
                )
            )
            pieces.append(
                np.repeat(matched[is_full_match].astype(np.int32), match_counts)
            )
        return np.concatenate(positions), np.concatenate(pieces)

    def _relax(
        self, positions: np.ndarray, pieces: np.ndarray, index_in_segment: np.ndarray
    ) -> np.ndarray:
        """Return, for each character, the last piece in the encoding of the segment prefix ending there.

        Edges with the same start index within their segments end at distinct characters, so they are relaxed together.
        """
        model = self._model
        last_piece = np.full(len(index_in_segment), model.unknown, np.int32)
        best_score = np.full(len(index_in_segment), -np.inf)
        sorted_starts, order = stable_sort(index_in_segment[positions])
        group_offsets = run_offsets(sorted_starts)[: _VECTORIZED_POSITIONS + 1].tolist()
        for low, high in pairwise(group_offsets):
            start = positions[order[low:high]]
            piece = pieces[order[low:high]]
            end = start + self._spans[piece] - 1
            if model.is_bpe:
                accepted = self._may_follow(
                    (
                        last_piece[start - 1]
                        if low
                        else np.full_like(piece, model.unknown)
                    ),
                    piece,
                )
            else:
                score = model.scores[piece] + (best_score[start - 1] if low else 0)
                accepted = score > best_score[end]
                best_score[end[accepted]] = score[accepted]
            last_piece[end[accepted]] = piece[accepted]
        remaining = order[group_offsets[-1] :]
        self._relax_singly(
            *map(
                memoryview,
                (positions[remaining], pieces[remaining], last_piece, best_score),
            )
        )
        return last_piece

    def _relax_singly(
        self,
        starts: memoryview,
        pieces: memoryview,
        last_piece: memoryview,
        best_score: memoryview,
    ) -> None:
        """Relax the remaining edges of very long segments, such as runs of one letter, one at a time.

        There are too few such segments to benefit from vectorisation.
        """
        spans = memoryview(self._spans)
        scores = memoryview(self._model.scores)
        is_bpe = self._model.is_bpe
        for start, piece in zip(starts, pieces):
            end = start + spans[piece] - 1
            if is_bpe:
                if self._adjacency[last_piece[start - 1] * len(spans) + piece]:
                    last_piece[end] = piece
            elif (score := best_score[start - 1] + scores[piece]) > best_score[end]:
                last_piece[end], best_score[end] = piece, score

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, order = stable_sort(left.astype(np.int64) * len(self._spans) + right)
        runs = run_offsets(pairs)
        is_allowed = np.empty(len(pairs), bool)
        run_allowed = np.fromiter(
            map(self._adjacency.__getitem__, pairs[runs[:-1]].tolist()),
            bool,
            len(runs) - 1,
        )
        is_allowed[order] = run_allowed.repeat(runs[1:] - runs[:-1])
        return is_allowed


def _allowed_bpe_edges(
    positions: np.ndarray, spans: np.ndarray, is_reserved: np.ndarray
) -> np.ndarray:
    """Return a mask of the edges that BPE may use.

    Reserved pieces are matched first (leftmost-longest), and merges apply only to the text between them.
    """
    ends = positions + spans
    reserved = np.flatnonzero(is_reserved)
    is_selected = np.zeros(len(positions), bool)
    prev_end = 0
    for edge in reserved[np.lexsort((-spans[reserved], positions[reserved]))]:
        if positions[edge] >= prev_end:
            is_selected[edge], prev_end = True, ends[edge]
    is_covered = np.zeros(ends.max(initial=0), bool)
    is_covered[expand_ranges(positions[is_selected], spans[is_selected])] = True
    covered_prefix_sum = lengths_to_offsets(is_covered)
    return is_selected | (covered_prefix_sum[ends] == covered_prefix_sum[positions])


def _segment_lengths(
    positions: np.ndarray, spans: np.ndarray, n_chars: int
) -> np.ndarray:
    """Split the lattice at boundaries that no edge crosses and return the segment lengths."""
    max_ends = np.zeros(n_chars, positions.dtype)
    np.maximum.at(max_ends, positions, positions + spans - 1)
    return np.diff(
        np.flatnonzero(np.maximum.accumulate(max_ends) == np.arange(n_chars)),
        prepend=-1,
    )


def _word_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of words, splitting at text boundaries and before each run of space markers."""
    raw = np.frombuffer(data + bytes(2), np.uint8)
    marker = SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (raw[:-2] == marker[0]) & (raw[1:-1] == marker[1]) & (raw[2:] == marker[2])
    )
    follows_marker = np.diff(marker_offsets, prepend=marker_offsets[:1]) == len(marker)
    boundaries = np.sort(
        np.append(marker_offsets[~follows_marker], text_offsets), kind="stable"
    )
    return boundaries[run_offsets(boundaries)[:-1]]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_INVALID_BYTES)
