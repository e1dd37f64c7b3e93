"""Build training examples from multi-party conversations, one from each participant's perspective.

The selected participant takes the assistant role and the others become named users. The loss is
computed on assistant messages only. Examples are rendered in ChatML.
"""

from __future__ import annotations

import base64
import re
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from farehouse.llm.arrays import to_list_array, lengths_to_offsets, to_struct_array
from farehouse.llm.frames import sliced_udf, let, with_fields
from farehouse.operators.ordered import running_totals
from farehouse.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
# Fixed per-turn overhead added to the speaker and text lengths. Bounds the number of turns per segment.
TURN_CHARS = 100
SLICE_MESSAGES = 4000
# Pre-tokenization pattern for GPT-2-style byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of a whitespace or non-whitespace run, so longer runs are encoded in chunks.
RUN_PART_CHARS = 4096
LONG_RUN = re.compile(
    rf"((?<!\S)\S{{{RUN_PART_CHARS},}}|(?<!\s)\s{{{RUN_PART_CHARS},}})"
)


def render_perspectives(turns: DataFrame, segment_chars: int = 500_000) -> DataFrame:
    """Render ``turns`` ``(conv_id, turn, role, text)`` once per participant (every role except ``system``).

    Returns ``conv_id``, ``perspective``, ``segment``, ``messages`` (role, name, content), the rendered
    ``text`` and ``loss_spans``. The spans cover assistant content and its end tokens, as zero-based
    code point ranges. To bound task memory, conversations longer than ``segment_chars`` are split into
    segments at turn boundaries, and each segment is rendered for every participant. Nothing is truncated.

    Turns are sorted by turn, role and text, nulls first, and duplicate rows are retained. Null text is
    treated as empty, a null role becomes an unnamed user with no perspective, and null ids form a single
    conversation. Conversations with no participants produce no rows. Other input columns are ignored.
    Characters in a name that could break the message header are replaced with underscores.
    """
    normalized = turns.selectExpr(
        "conv_id AS conv_id",
        "turn AS turn",
        "role AS speaker",
        "nvl(text, '') AS content",
    )
    normalized = normalized.withColumn(
        "size", F.length("content") + F.length(concat_ws("", "speaker")) + TURN_CHARS
    )
    sizes = normalized.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum("size").alias("total")
    )
    long_ids = materialize(sizes.filter(col("total") > segment_chars).select("long_id"))
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    turns_agg = sort_array(collect_list(struct("turn", "speaker", "content"))).alias(
        "turns"
    )

    short_conversations = (
        normalized.join(long_ids, is_long, "left_anti")
        .groupBy("conv_id")
        .agg(turns_agg)
    )
    examples = short_conversations.withColumn("segment", lit(0).cast("long")).select(
        "*", explode(array_distinct("turns.speaker")).alias("perspective")
    )
    if not long_ids.isEmpty():
        long_conversation_turns = normalized.join(long_ids, is_long, "left_semi")
        examples = examples.unionByName(
            _split_conversations(long_conversation_turns, turns_agg, segment_chars)
        )

    messages = transform(
        "turns", lambda turn: _build_message(turn, col("perspective"))
    ).alias("messages")
    perspectives = examples.filter(col("perspective") != SYSTEM).select(
        "conv_id", "perspective", "segment", messages
    )
    rendered = transform(
        "messages",
        lambda message: concat(
            _format_header(message), message["content"], lit(f"{END}\n")
        ),
    )
    return perspectives.withColumns(
        {"text": concat_ws("", rendered), "loss_spans": _loss_spans(col("messages"))}
    )


def _split_conversations(
    turns: DataFrame, turns_agg: Column, segment_chars: int
) -> DataFrame:
    """Split long conversations into one row per segment and speaker. A turn belongs to the segment where it starts."""
    turns_with_ids = materialize(
        turns.withColumn("copy", monotonically_increasing_id())
    )
    turns_with_totals = running_totals(
        turns_with_ids, ["conv_id"], ["turn", "speaker", "content", "copy"], ["size"]
    )
    segment = expr(f"(size_so_far - size) div {segment_chars}").alias("segment")
    speakers = materialize(
        turns_with_ids.selectExpr(
            "conv_id AS long_id", "speaker AS perspective"
        ).distinct()
    )
    segments = turns_with_totals.groupBy("conv_id", segment).agg(turns_agg)
    return segments.join(speakers, col("conv_id").eqNullSafe(col("long_id"))).drop(
        "long_id"
    )


def _build_message(turn: Column, perspective: Column) -> Column:
    speaker = turn["speaker"]
    role = (
        when(speaker == SYSTEM, SYSTEM)
        .when(speaker == perspective, "assistant")
        .otherwise("user")
    )
    name = when(role == "user", regexp_replace(speaker, r"[\s<>|\p{Cc}\p{Z}]", "_"))
    return struct(
        role.alias("role"), name.alias("name"), turn["content"].alias("content")
    )


def _format_role_line(message: Column) -> Column:
    return concat(concat_ws(" name=", message["role"], message["name"]), lit("\n"))


def _format_header(message: Column) -> Column:
    return concat(lit(START), _format_role_line(message))


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        def build_next_state(start: Column) -> Column:
            length = F.length(message["content"]).cast("long") + len(END)
            span = array(struct(start.alias("start"), length.alias("length")))
            spans = when(
                message["role"] == "assistant", concat(acc["spans"], span)
            ).otherwise(acc["spans"])
            return struct((start + length + 1).alias("end"), spans.alias("spans"))

        return let(acc["end"] + F.length(_format_header(message)), build_next_state)

    initial_state = expr(
        "struct(0L AS end, cast(array() AS array<struct<start: long, length: long>>) AS spans)"
    )
    return aggregate(messages, initial_state, accumulate_spans)["spans"]


@dataclass(frozen=True)
class ChatTokenizer:
    """Byte-level BPE tokenizer defined by the contents of a tiktoken rank file and the two ChatML special token ids."""

    rank_file: bytes
    start_id: int
    end_id: int
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path) -> ChatTokenizer:
        """Load a rank file. Special token ids follow the end-of-text id, which by convention follows the last rank."""
        content = Path(path).read_bytes()
        num_ranks = len(content.splitlines())
        return cls(content, num_ranks + 1, num_ranks + 2)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        special_tokens = {START: self.start_id, END: self.end_id}
        return tiktoken.Encoding(
            "chat",
            pat_str=self.pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids, treating special tokens as ordinary text."""
        ids = []
        for index, part in enumerate(
            LONG_RUN.split(text) if len(text) > RUN_PART_CHARS else [text]
        ):
            step = RUN_PART_CHARS if index % 2 else len(part) + 1
            for start in range(0, len(part), step):
                ids += self.encoding.encode_ordinary(part[start : start + step])
        return np.array(ids, np.int32)


def with_token_masks(examples: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """Add ``token_ids`` and ``loss_mask`` to rendered examples. The mask is true for tokens within ``loss_spans``.

    Headers and content are encoded separately, so no token crosses a mask boundary. Special token
    strings inside a message are encoded as ordinary text.
    """

    def tokenize(conversations: pa.Array) -> pa.Array:
        encode = cache(tokenizer.encode)
        start_token, end_token = np.array(
            [[tokenizer.start_id], [tokenizer.end_id]], np.int32
        )
        parts, masks, part_ends = [], [], []
        for conversation in conversations.to_pylist():
            for message in conversation:
                parts += [
                    start_token,
                    encode(message["title"]),
                    encode(message["content"]),
                    end_token,
                    encode("\n"),
                ]
                masks += [False, False, message["trained"], message["trained"], False]
            part_ends.append(len(parts))
        lengths = np.array([len(part) for part in parts])
        offsets = lengths_to_offsets(lengths)[[0, *part_ends]]
        ids = np.concatenate(parts)
        mask = np.repeat(masks, lengths)
        return to_struct_array(
            token_ids=to_list_array(ids, offsets),
            loss_mask=to_list_array(mask, offsets),
        )

    def to_tokenizer_input(message: Column) -> Column:
        is_assistant = (message["role"] == "assistant").alias("trained")
        return struct(
            _format_role_line(message).alias("title"),
            message["content"].alias("content"),
            is_assistant,
        )

    tokenize_udf = sliced_udf(
        tokenize, "token_ids array<int>, loss_mask array<boolean>", SLICE_MESSAGES
    )
    return with_fields(
        examples, tokenize_udf(transform("messages", to_tokenizer_input))
    )
