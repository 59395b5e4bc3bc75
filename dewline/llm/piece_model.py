"""Parse a SentencePiece model into the vocabulary and scores used for encoding and decoding."""

import io
import math
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# Field numbers and enum values of SentencePiece's ModelProto message.
_PIECES = 1
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_PIECE_TYPE = 3
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED_OR_UNUSED = (4, 5)

_CACHE_SLOTS = 1_048_573  # a prime


class PieceModel:
    """The vocabulary of a unigram or BPE model, with piece types and scores."""

    def __init__(self, proto: bytes) -> None:
        self.is_bpe = _is_bpe(proto)
        self.processor = processor = SentencePieceProcessor(model_proto=proto)
        all_ids = list(range(processor.vocab_size()))
        self.pieces: list[str] = processor.id_to_piece(all_ids)
        self.unknown: int = processor.unk_id()
        self.is_byte = np.array(processor.is_byte(all_ids))
        self.is_control = np.array(processor.is_control(all_ids))
        self.text_ids = np.setdiff1d(
            np.flatnonzero(~self.is_byte & ~self.is_control), self.unknown
        )
        self.scores = np.array(processor.get_score(all_ids))
        self.scores[self.unknown] = self.scores[self.text_ids].min() - 10

    def gains(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a scorer for transitions between pieces. The unknown piece is the start state."""
        scores = self.scores
        return (
            _StablePairScorer(self)
            if self.is_bpe
            else lambda _, current: scores[current]
        )


class _StablePairScorer:
    """BPE transition scorer: 0 for stable pairs, which BPE leaves unchanged, and -inf otherwise.

    Exactly one segmentation of a text contains only stable pairs (Berglund and van der Merwe,
    2023), and that segmentation is its BPE encoding.
    """

    def __init__(self, model: PieceModel) -> None:
        ids = {model.pieces[piece_id]: piece_id for piece_id in model.text_ids.tolist()}
        scores = {
            piece: model.scores[piece_id].item() for piece, piece_id in ids.items()
        }
        self.size = len(model.pieces)
        # Merge history per piece: each merge's score, and the first and last parts before it.
        shape = (self.size, max(map(len, ids)))
        self.next_merge = np.full(shape, -math.inf, np.float32)
        self.first_part, self.last_part = np.full((2, *shape), model.unknown, np.int32)
        self.can_form = np.ones(self.size, bool)
        merge_scores = {self.size**2: -math.inf}
        for piece, piece_id in ids.items():
            for step, (parts, score) in enumerate(_iter_bpe_merges(piece, scores)):
                self.next_merge[piece_id, step] = score
                self.first_part[piece_id, step] = ids.get(parts[0], model.unknown)
                self.last_part[piece_id, step] = ids.get(parts[-1], model.unknown)
            self.can_form[piece_id] = len(parts) == 1
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in ids and right in ids:
                    merge_scores[ids[left] * self.size + ids[right]] = scores[piece]
        self.joined_pairs = np.array(sorted(merge_scores))
        self.join_scores = np.array([merge_scores[pair] for pair in self.joined_pairs])

    @cached_property
    def _cache(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(_CACHE_SLOTS, -1), np.zeros(_CACHE_SLOTS, bool)

    def __call__(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        cached_pairs, cached_results = self._cache
        pairs = previous * self.size + current
        slots = pairs % _CACHE_SLOTS
        is_stable = cached_results[slots]
        misses = np.flatnonzero(cached_pairs[slots] != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            results = self._are_stable(*np.divmod(new_pairs, self.size))
            (
                cached_pairs[new_pairs % _CACHE_SLOTS],
                cached_results[new_pairs % _CACHE_SLOTS],
            ) = (new_pairs, results)
            is_stable[misses] = results[inverse]
        return np.where(is_stable, 0, -math.inf)

    def _are_stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority and check that no cross-boundary merge applies."""
        is_stable = self.can_form[right]
        active_pairs = np.arange(len(left))
        left = left * self.next_merge.shape[1]
        right = right * self.next_merge.shape[1]
        while len(active_pairs):
            left_score = self.next_merge.take(left)
            right_score = self.next_merge.take(right)
            boundary_pairs = self.last_part.take(left).astype(
                int
            ) * self.size + self.first_part.take(right)
            idx = self.joined_pairs.searchsorted(boundary_pairs)
            cross_score = np.where(
                self.joined_pairs[idx] == boundary_pairs,
                self.join_scores[idx],
                -math.inf,
            )
            merges_across = (cross_score > left_score) & (
                cross_score >= right_score
            )  # ties go to the leftmost merge
            is_stable[active_pairs[merges_across]] = False
            is_active = ~merges_across & (
                np.maximum(left_score, right_score) > -math.inf
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            left = left[is_active]
            right = right[is_active]
            active_pairs = active_pairs[is_active]
        return is_stable


def _iter_bpe_merges(
    piece: str, scores: dict[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the parts of a piece at each BPE step, with the score of the next merge."""
    parts = list(piece)
    while True:
        merge_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        yield parts, (best_score := max(merge_scores, default=-math.inf))
        if best_score == -math.inf:
            return
        idx = merge_scores.index(best_score)
        parts = [*parts[:idx], parts[idx] + parts[idx + 1], *parts[idx + 2 :]]


def _is_bpe(proto: bytes) -> bool:
    """Return True for BPE and False for unigram. Raise for models a lattice cannot encode."""
    model_type = _UNIGRAM
    for number, value in _fields(proto):
        if number == _TRAINER_SPEC:
            model_type = dict(_fields(value)).get(_MODEL_TYPE, model_type)
        elif (
            number == _PIECES
            and dict(_fields(value)).get(_PIECE_TYPE) in _USER_DEFINED_OR_UNUSED
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    return model_type == _BPE


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a Protocol Buffers message."""
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield number, _read_varint(stream)
        else:
            yield number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: io.BytesIO) -> int:
    continuation_bit, value = divmod(stream.read(1)[0], 128)
    return value + (128 * _read_varint(stream) if continuation_bit else 0)
