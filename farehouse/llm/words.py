"""Word tokenization and n-gram hashing for a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from farehouse.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_byte_buffer,
)

# ASCII whitespace, as the body of a regex character class and as bytes.
SPACE_CLASS = r"\x20\x09-\x0D"
SPACES = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray  # byte offset of each word in the concatenated texts

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]


def split_words(
    texts: pa.Array, separators: bytes = SPACES, lower: bool = False
) -> Words:
    """Split texts on runs of ASCII ``separators``, lowercasing A-Z if ``lower`` is set. Null texts have no words."""
    data, offsets = to_byte_buffer(texts)
    content = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        content.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    last_indices = np.flatnonzero(in_word & ~continues_word[1:])
    words = from_byte_buffer(
        content.translate(None, separators),
        lengths_to_offsets(last_indices + 1 - starts),
    ).dictionary_encode()
    return Words(
        words.indices.to_numpy(),
        words.dictionary,
        np.searchsorted(starts, offsets),
        starts,
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into words, ignoring ASCII case and punctuation."""
    return split_words(texts, NON_ALPHANUMERIC, lower=True)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram that starts at each position, zero-padding past the end."""
    combined = hashes.copy()
    for shift in range(1, n):
        combined *= GOLDEN_RATIO_64
        combined[:-shift] += hashes[shift:]
    return mix(combined)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``n``-word shingles, in order, and the offsets that delimit the texts.

    A text with fewer than ``n`` words, including an empty one, produces a single shingle.
    """
    pad_offsets = np.arange(len(words.bounds)) * n
    padded = np.zeros(len(words.codes) + pad_offsets[-1], np.uint64)
    starts = (words.bounds + pad_offsets)[:-1]
    padded[concat_ranges(starts, words.counts())] = words.hashes()
    counts = np.maximum(words.counts() - n + 1, 1)
    return ngram_hashes(padded, n)[concat_ranges(starts, counts)], lengths_to_offsets(
        counts
    )
