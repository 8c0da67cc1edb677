"""The vocabulary of a SentencePiece model, and the BPE adjacency check for its pieces."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as formats

from rimecast.llm.arrays import lengths_to_offsets

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_MERGE = -math.inf
_MAX_CACHED_PAIRS = 600_000


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


class PieceModel:
    """A unigram or BPE model parsed from its serialised bytes. ``SPACE_MARKER`` represents a space and starts a word.

    A *reserved* piece is a user-defined symbol, such as a chat marker. It is never split or merged.
    """

    def __init__(self, serialized: bytes):
        model = formats.ModelProto.FromString(serialized)
        piece_types = formats.ModelProto.SentencePiece
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        entries = [(entry.piece, entry.score, entry.type) for entry in model.pieces]
        learned = {
            piece_id: piece
            for piece_id, (piece, _, piece_type) in enumerate(entries)
            if piece_type == piece_types.NORMAL
        }
        reserved = {
            piece_id: piece
            for piece_id, (piece, _, piece_type) in enumerate(entries)
            if piece_type == piece_types.USER_DEFINED
        }
        self.pieces = dict(sorted((learned | reserved).items()))
        self.reserved = list(reserved)
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and BPE models that mark the start of a word are supported"
            )
        if any(piece_type == piece_types.UNUSED for _, _, piece_type in entries):
            raise ValueError("unused pieces are not supported")
        alphabet = "".join(piece for piece in self.pieces.values() if len(piece) == 1)
        if any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces.values()
        ):
            raise ValueError("pieces must lie within one word")
        if set().union(*learned.values()) - set(alphabet):
            raise ValueError("each character of a learned piece must be a piece")

        self.normalize = sentencepiece.SentencePieceProcessor(
            model_proto=serialized
        ).normalize
        self.is_bpe = trainer.model_type == trainer.BPE
        self.adds_space = normalizer.add_dummy_prefix
        self.trims_spaces = normalizer.remove_extra_whitespaces
        self.unknown = next(
            piece_id
            for piece_id, (_, _, piece_type) in enumerate(entries)
            if piece_type == piece_types.UNKNOWN
        )
        self.scores = np.array([score for _, score, _ in entries])
        # SentencePiece hard-codes the penalty for unknown characters and the bonus that prioritises reserved pieces.
        self.scores[self.unknown] = self.scores[list(learned)].min() - 10
        self.scores[self.reserved] = [
            0.1 * (len(piece.encode()) - 1) for piece in reserved.values()
        ]

        self.lengths = np.array(
            [len(self.pieces.get(piece_id, "")) for piece_id in range(len(entries))],
            np.int32,
        )
        self.characters, self.starts = (
            code_points("".join(self.pieces.values())),
            lengths_to_offsets(self.lengths)[:-1],
        )
        self.alphabet = code_points(alphabet)

        byte_ids = {
            int(piece[3:5], 16): piece_id
            for piece_id, (piece, _, piece_type) in enumerate(entries)
            if piece_type == piece_types.BYTE
        }
        self.byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)])
            if trainer.byte_fallback
            else None
        )
        surfaces = {
            piece_id: piece.replace(SPACE_MARKER, " ").encode()
            for piece_id, piece in self.pieces.items()
        }
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
        surfaces[self.unknown] = trainer.unk_surface.encode()
        self.surfaces = [
            surfaces.get(piece_id, b"") for piece_id in range(len(entries))
        ]


class AdjacencyCache(dict):
    """A lazy cache of whether two pieces can be adjacent in BPE output, keyed by ``left * vocabulary size + right``.

    A sequence of pieces is the BPE encoding of its text if and only if each adjacent pair is the encoding of that
    pair's text (Berglund and van der Merwe, 2023). The unknown piece never merges, and also marks the start of a word.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self._model = model
        self._priority = dict(
            zip(model.pieces.values(), model.scores[list(model.pieces)].tolist())
        )
        self._histories = {
            piece_id: [(_NO_MERGE, " ", " ")]
            for piece_id in (model.unknown, *model.reserved)
        }

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        left, right = map(self._history, divmod(pair_key, len(self._model.scores)))
        self[pair_key] = allowed = bool(left and right) and self._stay_apart(
            left, right
        )
        return allowed

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return a piece's merge history as (next merge priority, first symbol, last symbol) states.

        There is one state before each merge and one after the last. The history is empty if BPE cannot reach the piece.
        """
        if piece_id not in self._histories:
            symbols = list(self._model.pieces[piece_id])
            states = []
            while True:
                priorities = [
                    self._priority.get(left + right, _NO_MERGE)
                    for left, right in pairwise(symbols)
                ]
                states.append(
                    (
                        max_priority := max(priorities, default=_NO_MERGE),
                        symbols[0],
                        symbols[-1],
                    )
                )
                if max_priority == _NO_MERGE:
                    break
                merge_idx = priorities.index(max_priority)
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
            self._histories[piece_id] = states if len(symbols) == 1 else []
        return self._histories[piece_id]

    def _stay_apart(
        self, left: list[tuple[float, str, str]], right: list[tuple[float, str, str]]
    ) -> bool:
        """Replay both merge histories and check that no cross-boundary merge takes priority. The leftmost wins ties."""
        left_idx = right_idx = 0
        while True:
            (left_priority, _, tail), (right_priority, head, _) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_priority = self._priority.get(tail + head, _NO_MERGE)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == _NO_MERGE:
                return True
            if left_priority >= right_priority:
                left_idx += 1
            else:
                right_idx += 1
