"""SentencePiece encoding and decoding of a corpus.

Text is split into *words* at boundaries that no piece can span, so words are segmented independently.
Each block of documents requests the segmentations of its distinct words. Words are deduplicated across
the corpus so each goes through the lattice once, and blocks assemble their documents from the responses.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, make_valid_utf8
from pyspark.sql.types import StructType

from farehouse.llm.arrays import (
    from_byte_buffer,
    run_start_mask,
    lengths_to_offsets,
    to_byte_buffer,
)
from farehouse.llm.blocks import (
    SELF_SENDER,
    Batches,
    Blocks,
    pack_messages,
    with_columns,
)
from farehouse.llm.frames import (
    sliced_udf,
    carried,
    estimate_num_partitions,
    unpack_columns,
    total_text_bytes,
)
from farehouse.llm.lattice import best_paths
from farehouse.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, UNKNOWN, PieceModel

# Input text bytes per word hash bucket.
BUCKET_TEXT_BYTES = 8 << 20
# Input text bytes per lattice task. Each task sorts all edges of its distinct words, far more data than the words.
LATTICE_TEXT_BYTES = 1 << 20
# Vocabulary grows sublinearly with corpus size and the edge sort can spill, so more tasks would only add overhead.
MAX_LATTICE_TASKS = 100_000
# Terminates each word in a message and, at code width, each path. This byte never occurs in valid UTF-8.
END = 0xFF
# Each word's lattice is held in memory as one group. Longer unsplittable runs, such as a million
# identical letters, are segmented locally by the SentencePiece library, which produces the same ids.
LONGEST_WORD_BYTES = 1 << 14
DECODE_SLICE_IDS = 1 << 19


def encode(docs: DataFrame, model: PieceModel, decode_again: bool = False) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the SentencePiece ids of the full text without BOS or EOS tokens.

    All rows are returned. Null text gives null and empty text gives an empty array. Special token names
    in the input are treated as plain text. ``decode_again`` adds ``text`` back, decoded from the ids, so
    a round-trip check avoids the second Python worker that :func:`decode` would require.
    """
    docs = docs.drop("token_ids")
    input_df = carried(docs, "text")
    text_bytes = total_text_bytes(input_df)
    num_buckets = estimate_num_partitions(
        docs.sparkSession, text_bytes, BUCKET_TEXT_BYTES
    )
    num_tasks = min(
        estimate_num_partitions(docs.sparkSession, text_bytes, LATTICE_TEXT_BYTES),
        MAX_LATTICE_TASKS,
    )
    encoder = _Coder(model, num_buckets)
    blocks = Blocks(input_df, num_buckets, _Normalizer(model.serialized))
    requests = blocks.visit(encoder.ask)
    words = blocks.deliver(_distinct_words, requests, schema="address int, word string")
    payload = concat("path", lit(bytes([END] * model.code_type.itemsize)))
    paths = best_paths(words, model, num_tasks).select(
        "address", lit(SELF_SENDER).alias("sender"), payload.alias("payload")
    )
    responses = blocks.deliver(encoder.answer, requests, paths)
    added_schema = StructType.fromDDL(
        "token_ids array<int>, text binary" if decode_again else "token_ids array<int>"
    )
    assemble = partial(
        encoder.assemble, decoder=_Decoder(model) if decode_again else None
    )
    encoded_df = blocks.visit(
        assemble,
        responses,
        schema=StructType([*input_df.drop("text").schema, *added_schema]),
    )
    result_df = unpack_columns(
        encoded_df, [*docs.drop("text").columns, *added_schema.names]
    )
    return (
        result_df.withColumn("text", col("text").cast("string"))
        if decode_again
        else result_df
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, as normalised by the model. Null input returns null.

    BOS and EOS tokens are dropped. Null and out-of-vocabulary ids are treated as the unknown
    piece, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    return make_valid_utf8(
        sliced_udf(_Decoder(model), "binary", DECODE_SLICE_IDS)(token_ids).cast(
            "string"
        )
    )


class _Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, model: PieceModel):
        self.unknown = model.kinds.index(UNKNOWN)
        self.is_control = np.equal(model.kinds, CONTROL)
        pieces = model.spellings()
        prefix = b" " if model.adds_space or model.trims_spaces else b""
        # The second half of the table holds start-of-text variants, without the prefix space added by encoding.
        stripped = [
            text.removeprefix(prefix) if kind == NORMAL else text
            for text, kind in zip(pieces, model.kinds)
        ]
        self.spellings = pa.array(pieces + stripped, pa.large_binary())

    def __call__(self, rows: pa.Array) -> pa.Array:
        bounds = lengths_to_offsets(
            pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        )
        vocab_size = len(self.is_control)
        ids = pc.fill_null(rows.flatten(), self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown)
        non_control_positions = np.append(
            np.flatnonzero(~self.is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, bounds[:-1])
        ]
        ids[first_positions[first_positions < bounds[1:]]] += vocab_size
        data, offsets = to_byte_buffer(self.spellings.take(ids))
        return pc.if_else(
            rows.is_valid(),
            from_byte_buffer(data, offsets[bounds]).cast(pa.binary()),
            None,
        )


class _Normalizer:
    """Applies the model's normalisation rules and replaces whitespace markers with spaces."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.serialized)

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalize = self._processor.normalize
        space_marker = SPACE_MARK.encode()
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [
                text and normalize(text).replace(space_marker, b" ")
                for text in raw_texts
            ],
            pa.binary(),
        )


class _Coder:
    """Encoding stages before and after the lattice. Responses omit words, which can be decoded from their paths."""

    def __init__(self, model: PieceModel, buckets: int):
        self.buckets = buckets
        self.verbatim = model.without_normalizer()
        self.separable = model.separable()
        self.code_type = model.code_type
        self.unknown = model.kinds.index(UNKNOWN)
        # These lookup tables are indexed by code + 256 with wraparound, so the first 256 entries are the bytes.
        self.spellings = pa.array(
            [bytes([byte]) for byte in range(256)] + model.spellings(),
            pa.large_binary(),
        )
        self.ids = np.append(
            model.byte_ids(), np.arange(len(model.pieces), dtype=np.int32)
        )

    def ask(
        self, block: int, batches: Batches, _: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        words = pa.chunked_array(
            [self._words(batch["text"])[0].unique() for batch in batches]
        ).unique()
        words = words.filter(pc.invert(_is_overlong(words)))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
            np.uint64,
            len(words),
        )
        yield pack_messages(_append_terminator(words, 1), hashes % self.buckets, block)

    def answer(
        self, bucket: int, segmented: pa.Table, questions: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        vocab, paths = self._lexicon(segmented)
        words, senders = _unpack_word_requests(questions)
        yield pack_messages(
            _append_terminator(paths, self.code_type.itemsize).take(
                pc.index_in(words, value_set=vocab)
            ),
            senders,
            bucket,
        )

    def assemble(
        self, _: int, batches: Batches, responses: pa.Table, decoder: _Decoder | None
    ) -> Batches:
        vocab, paths = self._lexicon(responses)
        for batch in batches:
            words, bounds = self._words(batch["text"])
            words = words.dictionary_encode()
            data, offsets = to_byte_buffer(
                self._paths(words.dictionary, vocab, paths).take(words.indices)
            )
            ids = self.ids[self._entries(data)]
            bounds = offsets[bounds] // self.code_type.itemsize
            if (is_unknown := ids == self.unknown).any():
                # Collapse consecutive unknown characters into a single unknown piece.
                keep_mask = ~is_unknown | run_start_mask(ids)
                keep_mask[bounds[bounds < len(ids)]] = True
                ids = ids[keep_mask]
                bounds = lengths_to_offsets(keep_mask)[bounds]
            token_ids = pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), ids, mask=batch["text"].is_null()
            )
            encoded = with_columns(batch.drop_columns("text"), token_ids=token_ids)
            yield with_columns(encoded, text=decoder(token_ids)) if decoder else encoded

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat, ordered array of words and return it with the offsets that delimit each text."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable.take(
            np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return from_byte_buffer(data, starts), np.searchsorted(starts, offsets)

    def _paths(self, words: pa.Array, vocab: pa.Array, paths: pa.Array) -> pa.Array:
        word_paths = paths.take(pc.index_in(words, value_set=vocab))
        overlong = _is_overlong(words)
        if overlong.true_count:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.verbatim)
            fallback = [
                np.array(processor.encode(word.as_py()), self.code_type).tobytes()
                for word in words.filter(overlong)
            ]
            word_paths = pc.replace_with_mask(
                word_paths, overlong, pa.array(fallback, word_paths.type)
            )
        if word_paths.null_count:
            raise RuntimeError("a block holds other words than those it asked for")
        return word_paths

    def _entries(self, paths: np.ndarray) -> np.ndarray:
        return paths.view(self.code_type) + 256

    def _lexicon(self, messages: pa.Table) -> tuple[pa.Array, pa.Array]:
        """Decode the paths in ``messages`` and return aligned arrays of words and paths."""
        data, _ = to_byte_buffer(messages["payload"])
        indices = self._entries(data)
        decoded = to_byte_buffer(self.spellings.take(indices))[0]
        return _split(decoded, decoded == END), _split(
            data.view(self.code_type), indices == END
        )


def _is_overlong(words: pa.Array) -> pa.Array:
    return pc.greater(pc.binary_length(words), LONGEST_WORD_BYTES)


def _append_terminator(values: pa.Array, width: int) -> pa.Array:
    terminator = pa.scalar(bytes([END] * width), values.type)
    separator = pa.scalar(b"", values.type)
    return pc.binary_join_element_wise(values, terminator, separator)


def _split(values: np.ndarray, is_terminator: np.ndarray) -> pa.Array:
    """Split a buffer on terminators and drop them. This is the inverse of :func:`_append_terminator`."""
    ends = np.flatnonzero(is_terminator)
    return from_byte_buffer(
        values[~is_terminator].tobytes(),
        np.append(0, ends - np.arange(len(ends))) * values.itemsize,
    )


def _unpack_word_requests(questions: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the requested words and the sender of each."""
    data, offsets = to_byte_buffer(questions["payload"])
    counts = np.diff(np.searchsorted(np.flatnonzero(data == END), offsets))
    return _split(data, data == END), np.repeat(questions["sender"].to_numpy(), counts)


def _distinct_words(
    bucket: int, _: pa.Table, questions: pa.Table
) -> Iterator[pa.RecordBatch]:
    words = _unpack_word_requests(questions)[0].unique().cast(pa.string())
    yield pa.record_batch(
        {"address": np.full(len(words), bucket, np.int32), "word": words}
    )
