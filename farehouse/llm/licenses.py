"""License notice detection using MinHash LSH for candidate retrieval and exact containment for verification.

A notice is a small part of a document, so its similarity to the whole document is low. The text is
therefore split into overlapping windows at several scales, such that any occurrence of a template fits
in a window not much longer than the template. This gives a lower bound on their Jaccard similarity, and
each scale uses enough bands for sets at that similarity to collide with the target probability.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from farehouse.errors import InvalidInputError
from farehouse.llm.arrays import distinct, concat_ranges
from farehouse.llm.frames import sliced_udf
from farehouse.llm.license_notices import NOTICES, Template
from farehouse.llm.minhash import Banding, permutation_multipliers, short_hashes
from farehouse.llm.words import split_normalized_words, shingles

SHINGLE_WORDS = 3
BAND_ROWS = 2
# Maximum length of a match relative to its template, to allow for inserted names and years.
MAX_SPAN_RATIO = 1.25
# Limit the total template size because the index is shipped to every task.
MAX_TEMPLATE_CHARS = 16 << 20
MATCHES = (
    "array<struct<start: long, length: long, license: string, containment: double>>"
)
MATCH = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "license": pa.string(),
        "containment": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NOTICES,
    containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Add ``license_matches`` (with zero-based word offsets) and ``licenses`` (sorted license identifiers).

    A template matches if a span of ``text``, at most 25% longer than the template, contains at least a
    ``containment`` fraction of its three-word shingles, ignoring ASCII case and punctuation. The weakest
    such match is retrieved with probability ``recall``, with no false positives. Each template reports
    its best span (the earliest on ties) unless it overlaps a better match, ranked by containment and
    then by template size. This avoids confusing different versions of the same license.

    All rows are returned, and each is scanned independently. Null and empty texts have no matches.
    """
    index = TemplateIndex(templates, containment, recall)
    scanned_df = docs.withColumn(
        "license_matches", sliced_udf(index.scan, MATCHES)("text")
    )
    return scanned_df.withColumn(
        "licenses", array_sort(array_distinct("license_matches.license"))
    )


class WindowScale(NamedTuple):
    """Sliding windows of ``strides * stride`` shingles with step ``stride``, and the templates to search for."""

    stride: int
    strides: int
    templates: np.ndarray
    keys: np.ndarray  # shape: (bands, templates)


class TemplateIndex:
    """LSH index of each template's shingles and band keys, with the keys grouped by window scale."""

    def __init__(
        self, templates: Sequence[Template], containment: float, recall: float
    ):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
            raise InvalidInputError(
                f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
            )
        words = split_normalized_words(
            pa.array([template.text for template in templates], pa.string())
        )
        if (words.counts() < SHINGLE_WORDS).any():
            raise InvalidInputError(f"a template needs at least {SHINGLE_WORDS} words")
        hashes, offsets = shingles(words, SHINGLE_WORDS)
        self.licenses = [template.license for template in templates]
        self.shingles = [
            distinct(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ]
        self.needed = [
            math.ceil(containment * len(shingle_set) - 1e-9)
            for shingle_set in self.shingles
        ]
        self.reaches = (np.diff(offsets) * MAX_SPAN_RATIO).astype(int).tolist()
        ids_by_shape = defaultdict(list)
        for template_id, max_span in enumerate(self.reaches):
            stride = 1 << max((max_span // 2).bit_length() - 1, 0)
            ids_by_shape[stride, math.ceil((max_span - 1) / stride) + 1].append(
                template_id
            )
        self.scales = [
            self._scale(*shape, ids, recall)
            for shape, ids in sorted(ids_by_shape.items())
        ]

    def _scale(
        self, stride: int, num_strides: int, template_ids: list[int], recall: float
    ) -> WindowScale:
        sizes, min_overlaps = np.array(
            [(len(self.shingles[i]), self.needed[i]) for i in template_ids]
        ).T
        min_similarity = (
            min_overlaps / (sizes + stride * num_strides - min_overlaps)
        ).min()
        multipliers = permutation_multipliers(
            Banding.with_rows(BAND_ROWS, min_similarity, recall)
        ).T[:, :, None]
        keys = [
            _band_key((multipliers * short_hashes(self.shingles[i])).min(axis=2))
            for i in template_ids
        ]
        return WindowScale(
            stride, num_strides, np.array(template_ids), np.column_stack(keys)
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = shingles(split_normalized_words(texts), SHINGLE_WORDS)
        matches_by_doc = [[] for _ in range(len(texts))]
        candidates = distinct(
            np.concatenate([np.empty(0, np.int64), *self._retrieve(hashes, offsets)])
        )
        for candidate in candidates.tolist():
            doc_idx, template_id = divmod(candidate, len(self.licenses))
            matches_by_doc[doc_idx].extend(
                self._verify(
                    hashes[offsets[doc_idx] : offsets[doc_idx + 1]], template_id
                )
            )
        return pa.array(
            [_resolve_overlaps(matches) for matches in matches_by_doc], pa.list_(MATCH)
        )

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs for documents overlapping a window that shares a band key with a template.

        Pairs are encoded as ``doc_idx * num_templates + template_id``. Windows slide over the slice's
        concatenated texts. Each stride's min-hashes are derived from those of its two halves, so the
        permutations are computed once for all scales.
        """
        if not self.scales:
            return
        max_stride = self.scales[-1].stride
        padding = -len(hashes) % max_stride + max_stride * max(
            scale.strides for scale in self.scales
        )
        values = np.pad(short_hashes(hashes), (0, padding), "edge")
        for band, multipliers in enumerate(
            permutation_multipliers(
                Banding(max(len(s.keys) for s in self.scales), BAND_ROWS)
            )
        ):
            minima, stride = multipliers[:, None] * values, 1
            for scale in (scale for scale in self.scales if band < len(scale.keys)):
                while stride < scale.stride:
                    minima, stride = (
                        np.minimum(minima[:, ::2], minima[:, 1::2]),
                        2 * stride,
                    )
                num_windows = minima.shape[1] - scale.strides + 1
                keys = _band_key(
                    reduce(
                        np.minimum,
                        (minima[:, i : i + num_windows] for i in range(scale.strides)),
                    )
                )
                windows = np.flatnonzero(np.isin(keys, scale.keys[band], kind="sort"))
                window_hits, template_hits = np.nonzero(
                    keys[windows, None] == scale.keys[band]
                )
                starts = windows[window_hits] * stride
                window_bounds = np.minimum(
                    [starts, starts + scale.strides * stride - 1], len(hashes) - 1
                )
                first_doc, last_doc = (
                    np.searchsorted(offsets, window_bounds, "right") - 1
                )
                docs = concat_ranges(first_doc, last_doc - first_doc + 1)
                yield docs * len(self.licenses) + np.repeat(
                    scale.templates[template_hits], last_doc - first_doc + 1
                )

    def _verify(self, hashes: np.ndarray, template_id: int) -> Iterator[_Match]:
        """Yield the span with the most distinct template shingles, if it meets the containment threshold."""
        shingle_set = self.shingles[template_id]
        shingle_ids = np.searchsorted(shingle_set, hashes) % len(shingle_set)
        positions = np.flatnonzero(shingle_set[shingle_ids] == hashes)
        if len(positions) < self.needed[template_id]:
            return
        # To avoid double counting, count a shingle only in spans that cover it and start after its previous occurrence.
        order = np.argsort(shingle_ids[positions], kind="stable")
        previous = np.full(len(positions), -1)
        previous[order[1:]] = np.where(
            np.diff(shingle_ids[positions][order]) == 0, order[:-1], -1
        )
        earliest = np.maximum(
            previous + 1,
            np.searchsorted(positions, positions - self.reaches[template_id], "right"),
        )
        counts = np.cumsum(np.bincount(earliest, minlength=len(positions))) - np.arange(
            len(positions)
        )
        best = int(counts.argmax())
        if counts[best] >= self.needed[template_id]:
            start = int(positions[best])
            end = int(positions[earliest <= best][-1]) + SHINGLE_WORDS
            yield _Match(
                start,
                end - start,
                self.licenses[template_id],
                counts[best] / len(shingle_set),
                len(shingle_set),
            )


class _Match(NamedTuple):
    start: int
    length: int
    license: str
    containment: float
    size: int

    def beats(self, other: _Match) -> bool:
        overlaps = (
            self.start < other.start + other.length
            and other.start < self.start + self.length
        )
        return overlaps and (self.containment, self.size) > (
            other.containment,
            other.size,
        )


def _resolve_overlaps(matches: list[_Match]) -> list[tuple]:
    return sorted(
        {
            match[:4]
            for match in matches
            if not any(other.beats(match) for other in matches)
        }
    )


def _band_key(minima: np.ndarray) -> np.ndarray:
    """Combine a band's min-hashes (one per row, along the first axis) into a 32-bit key."""
    return reduce(lambda key, row: key * np.uint32(0x9E3779B1) + row, minima)
