"""SentencePiece model parsing and the piece lookup table that is joined to the lattice."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from farehouse.errors import InvalidInputError

# Limit the vocabulary size because the piece table is broadcast.
MAX_PIECES = 1 << 19
# SentencePiece's whitespace marker.
SPACE_MARK = "▁"
# Protobuf enum values for model types and piece types.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0
# A merge time packs a rank, a position and a tie-breaker into fields of this size.
TIME_FIELD = 1 << 20
# Serialized normalizer spec that disables the character map, dummy prefix and whitespace trimming.
NO_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")


@dataclass(frozen=True)
class PieceModel:
    """Pieces indexed by id, with whitespace markers replaced by spaces, plus encoding and decoding settings."""

    serialized: bytes
    is_bpe: bool
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    unknown_text: str
    adds_space: bool
    trims_spaces: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a unigram or BPE model, rejecting user-defined or unused pieces and whitespace-as-suffix models."""
        fields = list(_fields(serialized))
        entries = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        kinds = tuple(entry.get(3, NORMAL) for entry in entries)
        if trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE) or trainer.get(24):
            raise InvalidInputError(
                "only unigram and BPE models that mark the start of words are supported"
            )
        if set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE} or len(kinds) > MAX_PIECES:
            raise InvalidInputError(
                f"the model has user-defined or unused pieces, or more than {MAX_PIECES}"
            )
        return cls(
            serialized=serialized,
            is_bpe=trainer.get(3) == BPE,
            pieces=tuple(
                entry[1].decode().replace(SPACE_MARK, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=kinds,
            unknown_text=trainer[44].decode() if 44 in trainer else " ⁇ ",
            adds_space=bool(normalizer.get(3, 1)),
            trims_spaces=bool(normalizer.get(4, 1)),
        )

    @property
    def code_type(self) -> np.dtype:
        """The dtype of path codes. Low values are piece ids; the top 256 encode bytes of unknown characters."""
        return np.dtype(">u2" if len(self.pieces) + 256 <= 1 << 16 else ">u4")

    def without_normalizer(self) -> bytes:
        """Return the serialized model with normalisation disabled. Later protobuf fields override earlier ones."""
        return self.serialized + NO_NORMALIZER

    def ordinary(self) -> dict[str, int]:
        """Return a piece-to-id mapping of the normal pieces, the only ones that can match text."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == NORMAL
        }

    def byte_ids(self) -> np.ndarray:
        """Return the fallback piece id for each byte value, or the unknown id if the model has no byte fallback."""
        ids = np.full(256, self.kinds.index(UNKNOWN), np.int32)
        for piece_id in np.flatnonzero(np.equal(self.kinds, BYTE)):
            ids[int(self.pieces[piece_id][1:-1], 16)] = piece_id
        return ids

    def spellings(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        special_texts = {UNKNOWN: self.unknown_text, CONTROL: ""}
        return [
            (
                bytes([int(piece[1:-1], 16)])
                if kind == BYTE
                else special_texts.get(kind, piece).encode()
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def separable(self) -> np.ndarray:
        """Return a mask, indexed by ``first + 256 * second``, of the byte pairs that no piece or character spans."""
        separable = np.ones((256, 256), bool)
        separable[0x80:0xC0] = False
        for piece in map(str.encode, self.ordinary()):
            separable[list(piece[1:]), list(piece[:-1])] = False
        return separable.ravel()

    def table(self) -> pa.Table:
        """Build a table of each normal ``piece``, its ``code`` and ``score``, and its BPE ``time`` and ``right``."""
        ids = self.ordinary()
        merges = self._merges() if self.is_bpe else dict.fromkeys(ids, (0, 0))
        columns = {
            "piece": pa.array(list(merges), pa.string()),
            "time": pa.array(
                [merge_time for merge_time, _ in merges.values()], pa.int64()
            ),
            "right": pa.array(
                [right_length for _, right_length in merges.values()], pa.int32()
            ),
            "score": pa.array(
                [self.scores[ids[piece]] for piece in merges], pa.float32()
            ),
            "code": pa.array(
                [
                    ids[piece].to_bytes(self.code_type.itemsize, "big")
                    for piece in merges
                ],
                pa.binary(),
            ),
        }
        return pa.table(columns)

    def _merges(self) -> dict[str, tuple[int, int]]:
        """Map each piece reachable by BPE to its merge time and the length of its right part.

        BPE merges the highest-scoring adjacent pair first (the leftmost on ties), so a piece is built by
        the same merges at any position. It is complete once its lowest-priority merge, and the
        higher-priority merges which that one enables, have run. Merge times sort in this order for pieces
        with the same end position; add ``n * TIME_FIELD`` for a piece that ends ``n`` characters later.
        """
        ids = self.ordinary()
        ranks = np.unique(np.negative(self.scores), return_inverse=True)[1].tolist()
        merges = {piece: (0, 0) for piece in ids if len(piece) == 1}
        chains = []
        for piece in ids.keys() - merges.keys():
            boundaries, steps = list(range(len(piece) + 1)), []
            while pairs := [
                (ranks[ids[piece[a:c]]], a, b)
                for a, b, c in _triples(boundaries)
                if piece[a:c] in ids
            ]:
                rank, start, middle = min(pairs)
                steps.append((rank, start))
                boundaries.remove(middle)
            if len(boundaries) == 2:
                rank, start = max(steps)
                chain = [
                    (step_rank, pos - start)
                    for step_rank, pos in steps[steps.index((rank, start)) :]
                ]
                base_time = (rank + 1) * TIME_FIELD + start - len(piece)
                chains.append((chain, piece, base_time, len(piece) - middle))
        for tie_breaker, (_, piece, base_time, right_length) in enumerate(
            sorted(chains)
        ):
            merges[piece] = (base_time * TIME_FIELD + tie_breaker, right_length)
        return merges


def _triples(values: list[int]) -> Iterator[tuple[int, int, int]]:
    return zip(values, values[1:], values[2:])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
