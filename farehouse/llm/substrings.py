"""Exact substring deduplication across documents using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues such that any two positions both fall in
it after a common shift of less than one period. An *anchor* is the n-gram of ``window - period + 1``
words at a position in the cover. Two identical windows therefore share an anchor at the same offset,
wherever they start, so only the anchors (three of every seven positions by default) are compared
across the whole corpus. Duplicate anchors are extended to their enclosing windows, and the minimum
``doc_id`` is computed for each of those windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farehouse.llm.arrays import (
    from_byte_buffer,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    to_struct_array,
)
from farehouse.llm.blocks import (
    Batches,
    Blocks,
    pack_records,
    unpack_records,
    with_columns,
)
from farehouse.llm.frames import (
    carried,
    estimate_num_partitions,
    unpack_columns,
    total_text_bytes,
)
from farehouse.llm.words import GOLDEN_RATIO_64, Words, mix, ngram_hashes, split_words

# Target bytes of input text per anchor comparison bucket.
BUCKET_TEXT_BYTES = 16 << 20
RESULT_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, length: long>>"
)

ANCHOR_DTYPE = np.dtype(np.uint64)
WINDOW_DTYPE = np.dtype([("hash", np.uint64), ("doc_id", np.int64)])
NO_ID = np.iinfo(np.int64).max


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose differences cover every residue modulo ``period``."""
    candidates = (
        residues
        for size in count(math.isqrt(period))
        for residues in combinations(range(period), size)
    )
    return next(
        residues
        for residues in candidates
        if len({(a - b) % period for a in residues for b in residues}) == period
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove from ``text`` every span of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim, always against the original input.
    Removing a word also removes its trailing whitespace; everything else is preserved. Adds ``n_words``
    (before removal), ``n_removed`` and ``removed``, the removed spans as zero-based word ranges.
    ``period`` affects performance only, not the result.

    No rows are dropped, and null or short texts are unchanged. Duplicates within a document or
    between rows with the same id are ignored. Ids must be integers; null sorts last. Windows are
    compared by 64-bit hash within a bucket chosen by a second hash, so the false positive
    probability stays near 1e-12 per window at any corpus size.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    docs = docs.drop(*result_schema.names)
    packed_df = carried(docs, "doc_id", "text")
    num_buckets = estimate_num_partitions(
        docs.sparkSession, total_text_bytes(packed_df), BUCKET_TEXT_BYTES
    )
    search = _DuplicateSearch(window, period, difference_cover(period), num_buckets)
    blocks = Blocks(packed_df, num_buckets)
    duplicate_anchors = blocks.deliver(
        _find_duplicate_anchors, blocks.visit(search.anchors)
    )
    min_doc_ids = blocks.deliver(
        _find_min_doc_ids, blocks.visit(search.extensions, duplicate_anchors)
    )
    deduplicated_df = blocks.visit(
        search.cuts, min_doc_ids, schema=StructType([*packed_df.schema, *result_schema])
    )
    return unpack_columns(deduplicated_df, [*docs.columns, *result_schema.names])


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three deduplication passes over a block. Each batch emits a given hash at most twice."""

    window: int
    period: int
    cover: tuple[int, ...]
    buckets: int

    def anchors(
        self, block_id: int, batches: Batches, _: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            hashes = np.sort(
                ngram_hashes(words.hashes(), self._anchor_words)[
                    self._anchor_places(words)
                ]
            )
            hashes = hashes[_run_boundary_mask(hashes)]
            yield pack_records(hashes, hashes % self.buckets, block_id)

    def extensions(
        self, block_id: int, batches: Batches, responses: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        duplicate_anchors = pd.Index(
            unpack_records(responses, ANCHOR_DTYPE)[0]
        ).unique()
        for batch in batches:
            words = split_words(batch["text"])
            hashes = words.hashes()
            positions = self._anchor_places(words)
            positions = positions[
                duplicate_anchors.get_indexer(
                    ngram_hashes(hashes, self._anchor_words)[positions]
                )
                >= 0
            ]
            is_candidate = _coverage_mask(
                np.maximum(positions - self.period + 1, 0), positions + 1, len(hashes)
            )
            starts = np.flatnonzero(
                is_candidate & (_remaining_word_counts(words) >= self.window)
            )
            windows = np.empty(len(starts), WINDOW_DTYPE)
            windows["hash"] = ngram_hashes(hashes, self.window)[starts]
            windows["doc_id"] = _doc_ids_per_word(batch, words)[starts]
            order = np.lexsort([windows["doc_id"], windows["hash"]])
            order = order[_run_boundary_mask(windows["hash"][order])]
            bucket_hashes = ngram_hashes(mix(hashes + GOLDEN_RATIO_64), self.window)[
                starts[order]
            ]
            yield pack_records(windows[order], bucket_hashes % self.buckets, block_id)

    def cuts(
        self, _: int, batches: Batches, responses: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        windows = unpack_records(responses, WINDOW_DTYPE)[0]
        hashes, first_indices = np.unique(windows["hash"], return_index=True)
        hash_index = pd.Index(hashes)
        min_doc_ids = np.append(windows["doc_id"][first_indices], NO_ID)
        for batch in batches:
            words = split_words(batch["text"])
            window_min_ids = min_doc_ids[
                hash_index.get_indexer(ngram_hashes(words.hashes(), self.window))
            ]
            starts = np.flatnonzero(
                (window_min_ids < _doc_ids_per_word(batch, words))
                & (_remaining_word_counts(words) >= self.window)
            )
            yield _remove_words(
                batch,
                words,
                _coverage_mask(starts, starts + self.window, len(window_min_ids)),
            )

    @property
    def _anchor_words(self) -> int:
        return self.window - self.period + 1

    def _anchor_places(self, words: Words) -> np.ndarray:
        positions = np.arange(len(words.codes)) - np.repeat(
            words.bounds[:-1], words.counts()
        )
        in_cover = np.isin(np.arange(self.period), self.cover)[positions % self.period]
        return np.flatnonzero(
            in_cover & (_remaining_word_counts(words) >= self._anchor_words)
        )


def _find_duplicate_anchors(
    bucket: int, _: pa.Table, questions: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Send each anchor that occurs more than once back to its source blocks."""
    hashes, source_blocks = unpack_records(questions, ANCHOR_DTYPE)
    is_duplicate = pd.Index(hashes).duplicated(keep=False)
    yield pack_records(hashes[is_duplicate], source_blocks[is_duplicate], bucket)


def _find_min_doc_ids(
    bucket: int, _: pa.Table, questions: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Send each window's minimum ``doc_id`` to the blocks where it occurs with a larger id."""
    windows, source_blocks = unpack_records(questions, WINDOW_DTYPE)
    min_doc_ids = (
        pd.Series(windows["doc_id"])
        .groupby(windows["hash"], sort=False)
        .transform("min")
        .to_numpy()
    )
    is_duplicate = min_doc_ids < windows["doc_id"]
    windows["doc_id"] = min_doc_ids
    yield pack_records(windows[is_duplicate], source_blocks[is_duplicate], bucket)


def _run_boundary_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first and last element of each run of equal values."""
    is_run_start = run_start_mask(sorted_values)
    return is_run_start | np.roll(is_run_start, -1)


def _doc_ids_per_word(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    return np.repeat(
        pc.fill_null(batch["doc_id"].cast(pa.int64()), NO_ID).to_numpy(), words.counts()
    )


def _remaining_word_counts(words: Words) -> np.ndarray:
    return np.repeat(words.bounds[1:], words.counts()) - np.arange(len(words.codes))


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any ``[start, stop)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_words(
    batch: pa.RecordBatch, words: Words, is_removed: np.ndarray
) -> pa.RecordBatch:
    """Remove the masked words from ``text`` and add the ``n_words``, ``n_removed`` and ``removed`` columns."""
    data, offsets = to_byte_buffer(batch["text"])
    row_indices = words.owners()
    run_starts = np.flatnonzero(
        run_start_mask(is_removed) | run_start_mask(row_indices)
    )
    span_starts = run_starts[is_removed[run_starts]]
    span_lengths = np.diff(run_starts, append=len(is_removed))[is_removed[run_starts]]
    span_rows = row_indices[span_starts]
    byte_starts = words.starts[span_starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(data))[span_starts + span_lengths],
            offsets[span_rows + 1],
        )
        - byte_starts
    )
    span_offsets = np.searchsorted(span_starts, words.bounds)
    texts = from_byte_buffer(
        np.delete(data, concat_ranges(byte_starts, byte_lengths)),
        offsets - lengths_to_offsets(byte_lengths)[span_offsets],
    )
    return with_columns(
        batch,
        text=pc.if_else(
            batch["text"].is_valid(), texts.cast(batch["text"].type, safe=False), None
        ),
        n_words=words.counts(),
        n_removed=np.diff(lengths_to_offsets(span_lengths)[span_offsets]),
        removed=to_list_array(
            to_struct_array(
                start=span_starts - words.bounds[span_rows], length=span_lengths
            ),
            span_offsets,
        ),
    )
