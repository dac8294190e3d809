"""SentencePiece model wrapper providing a vocabulary table for Spark and executor-side helpers."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tocsin.llm.texts import TokenizedTexts, prefix_sums

# SentencePiece's whitespace marker. Pieces and words in this module use plain spaces instead.
_SPACE_MARK = "▁"
# The Viterbi fold is superlinear in word length, so longer words use a fallback encoder.
MAX_WORD_LENGTH = 128
# A *mark* bit-packs three fields into an integer: (rank, end, length) for a merge, or
# (flag, start, id) for a piece. The flag sorts above every rank.
POSITION_UNIT = 1 << 32
_RANK_UNIT = POSITION_UNIT << MAX_WORD_LENGTH.bit_length()
PIECE_FLAG = 1 << 62
NO_ID = POSITION_UNIT - 1
# Fixed-point scale factor for summing unigram scores as integers.
_SCORE_STEPS = 1 << 32
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10
# Appending this protobuf field to a serialized model disables normalization: empty character map,
# no dummy prefix and no whitespace removal.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(values) + 1]
    return np.frombuffer(data or b"", np.uint8)[: offsets[-1]], offsets


def _array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


class SentencePieceModel:
    """A unigram or BPE model loaded from its serialized bytes."""

    def __init__(self, content: bytes):
        self._content = bytes(content)

    def __reduce__(self) -> tuple:
        """Pickle only the model bytes; executors recompute the cached properties."""
        return type(self), (self._content,)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def is_unigram(self) -> bool:
        """Whether scores are unigram log probabilities. Only unigram supports n-best encoding."""
        try:
            self._library.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True

    @cached_property
    def byte_ids(self) -> list[int]:
        """The token id of each byte value, or the unknown id if the model has no byte fallback."""
        return [self._library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]

    @cached_property
    def _pieces(self) -> dict[str, int]:
        """Token ids by piece, excluding byte, control, unknown and unused pieces."""
        processor = self._library
        ids = list(range(len(self._library)))
        predicates = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        is_special = np.any([predicate(ids) for predicate in predicates], axis=0)
        pieces = (
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        )
        return {
            piece: token_id
            for token_id, piece in enumerate(pieces)
            if not is_special[token_id]
        }

    @cached_property
    def _scores(self) -> dict[str, float]:
        return dict(
            zip(self._pieces, self._library.get_score(list(self._pieces.values())))
        )

    def piece_table(self) -> pa.Table:
        """Return each ``piece`` and its ``marks`` (cost, then piece mark) as an edge at position 0.

        For unigram models, the cost is the negated score. For BPE, it is the marks of the merges
        that build the piece; pieces that are unreachable by merging are excluded.
        """
        scores = self._scores
        if self.is_unigram:
            costs = {
                piece: [round(-score * _SCORE_STEPS)] for piece, score in scores.items()
            }
        else:
            rank_by_score = {
                score: rank
                for rank, score in enumerate(sorted(set(scores.values()))[::-1])
            }
            ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
            merges_by_piece = {
                piece: list(_bpe_merges(piece, ranks)) for piece in ranks
            }
            costs = {
                piece: merges
                for piece, merges in merges_by_piece.items()
                if len(merges) == len(piece) - 1
            }
            if any(merges != sorted(merges) for merges in costs.values()):
                raise ValueError(
                    "The model ranks a piece above its parts, unlike trained BPE."
                )
        marks = [
            [*cost, PIECE_FLAG + self._pieces[piece]] for piece, cost in costs.items()
        ]
        return pa.table({"piece": list(costs), "marks": marks})

    @property
    def unknown_marks(self) -> list[int]:
        """The marks for an out-of-vocabulary character."""
        cost = round((_UNKNOWN_PENALTY - min(self._scores.values())) * _SCORE_STEPS)
        return [cost] * self.is_unigram + [PIECE_FLAG + NO_ID]

    @cached_property
    def _is_break(self) -> np.ndarray:
        """For each byte pair, whether the second byte starts a character and no piece has the pair."""
        data, offsets = _get_bytes_and_offsets(pa.array(list(self._pieces)))
        inner_positions = np.setdiff1d(
            np.arange(len(data)), offsets, assume_unique=True
        )
        is_break = np.ones((256, 256), bool)
        is_break[:, 0x80:0xC0] = False
        is_break[data[inner_positions - 1], data[inner_positions]] = False
        return is_break.ravel()

    def words(self, texts: pa.Array) -> TokenizedTexts:
        """Normalize and pre-tokenize texts, splitting at boundaries that no piece can span.

        The resulting words can be encoded independently without changing the output. They end at
        spaces, digits, punctuation and most ideographs, so they are short and often repeat.
        """
        normalized = (self._library.normalize(text) for text in texts.to_pylist())
        unescaped = [text.replace(_SPACE_MARK, " ") for text in normalized]
        data, offsets = _get_bytes_and_offsets(pa.array(unescaped, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_break.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = _array_from_buffers(
            data, boundaries, pa.large_string()
        ).dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.string())
        return TokenizedTexts(
            distinct_words,
            dict_encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode_outsized(self, words: list[str]) -> list[list[int]]:
        """Encode words that are too long for the lattice using the SentencePiece library."""
        processor = SentencePieceProcessor(
            model_proto=self._content + _IDENTITY_NORMALIZER_SPEC
        )
        return [processor.encode(word) for word in words]

    def join(self, word_ids: pa.ListArray, word_offsets: np.ndarray) -> pa.ListArray:
        """Concatenate per-word token ids into one list per text, collapsing consecutive unknowns."""
        ids = word_ids.values.to_numpy()
        offsets = word_ids.offsets.to_numpy()[word_offsets]
        unk_positions = np.flatnonzero(ids == self._library.unk_id())
        repeats = np.setdiff1d(unk_positions[1:][np.diff(unk_positions) == 1], offsets)
        offsets = offsets - np.searchsorted(repeats, offsets)
        return pa.ListArray.from_arrays(
            offsets, np.delete(ids, repeats) if len(repeats) else ids
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The surface form of each token id, as bytes."""
        surfaces = [b""] * len(self._library)
        for value, token_id in enumerate(self.byte_ids):
            surfaces[token_id] = bytes([value])
        for piece, token_id in self._pieces.items():
            surfaces[token_id] = piece.encode()
        surfaces[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        ).encode()
        return pa.array(surfaces, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, preserving nulls."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        data, offsets = _get_bytes_and_offsets(self._surfaces.take(ids))
        list_offsets = prefix_sums(id_lists.value_lengths().fill_null(0).to_numpy())
        dummy_prefix = (
            " " if self._library.normalize("a").startswith(_SPACE_MARK) else ""
        )
        raw_texts = _array_from_buffers(
            data, offsets[list_offsets], pa.large_binary()
        ).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(dummy_prefix)
            for text in raw_texts
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


def _bpe_merges(piece: str, ranks: dict[str, int]) -> Iterator[int]:
    """Yield the mark of each BPE merge within ``piece``, in the order the merges are applied."""
    boundaries = list(range(len(piece) + 1))
    while candidates := [
        (ranks[piece[start:end]], end, end - start, middle)
        for start, middle, end in zip(boundaries, boundaries[1:], boundaries[2:])
        if piece[start:end] in ranks
    ]:
        rank, end, length, middle = min(candidates)
        boundaries.remove(middle)
        yield rank * _RANK_UNIT + end * POSITION_UNIT + length
