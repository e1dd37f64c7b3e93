"""Segment words into SentencePiece pieces in Spark SQL, using a relational lattice and Viterbi decoding.

Every substring up to the maximum piece length is exploded and equi-joined to the piece table.
The matches are the edges of the word's lattice. They are grouped by word, and ``aggregate`` folds
over them from left to right, keeping the best path into each position.

For a unigram model, a longer edge is preferred if its path scores at least as high. BPE scores are merge
ranks and cannot be meaningfully summed, so an edge is instead preferred if it merges the current best edge
with the piece that precedes it at merge time. In both cases the path matches SentencePiece's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from farehouse.llm.piece_model import TIME_FIELD, UNKNOWN_PENALTY, PieceModel

# Substrings are taken from chunks of this many characters, because the cost of substr grows with the offset.
STRETCH = 256


def best_paths(words: DataFrame, model: PieceModel, num_partitions: int) -> DataFrame:
    """Return each word's ``address`` and the piece codes of its best ``path``.

    Expects distinct, non-empty ``(address, word)`` rows. Only the words are shuffled; their edges are
    generated, grouped and folded within the same partition.
    """
    pieces = words.sparkSession.createDataFrame(model.table())
    max_piece_len = max(map(len, model.ordinary()), default=1)
    partitioned = words.withColumn("key", xxhash64("word")).repartition(
        num_partitions, "key"
    )
    matches = _explode_substrings(partitioned, max_piece_len).join(
        broadcast(pieces), "piece", "left"
    )
    edges = matches.filter("code IS NOT NULL OR length = 1").select(
        "key", "address", _build_edge(model).alias("edge")
    )
    lattices = edges.groupBy("key", "address").agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    return lattices.select(
        "address", _viterbi(col("edges"), model, max_piece_len).alias("path")
    )


def _explode_substrings(words: DataFrame, max_piece_len: int) -> DataFrame:
    """Return one row per substring ``piece`` of up to ``max_piece_len`` characters, with its ``length`` and ``end``."""
    chunk_offsets = words.selectExpr(
        "*", f"explode(sequence(0, length(word) - 1, {STRETCH})) AS offset"
    )
    chunks = chunk_offsets.selectExpr(
        "key",
        "address",
        "offset",
        f"substr(word, offset + 1, {STRETCH + max_piece_len}) AS text",
    )
    starts = chunks.selectExpr(
        "*", f"explode(sequence(0, least(length(text), {STRETCH}) - 1)) AS start"
    )
    tail_expr = f"substr(text, start + 1, {max_piece_len}) AS tail"
    tails = starts.selectExpr("key", "address", "offset + start AS start", tail_expr)
    lengths = tails.selectExpr("*", "explode(sequence(1, length(tail))) AS length")
    return lengths.selectExpr(
        "key",
        "address",
        "start + length AS end",
        "length",
        "substr(tail, 1, length) AS piece",
    )


def _build_edge(model: PieceModel) -> Column:
    """Build an edge struct that sorts by end position, then evaluation order. Unknown characters use byte fallback."""
    byte_prefix = "FF" * (model.code_type.itemsize - 1)
    code = coalesce(
        "code", unhex(regexp_replace(F.hex("piece"), "..", f"{byte_prefix}$0"))
    )
    unknown_score = (
        min(
            (model.scores[piece_id] for piece_id in model.ordinary().values()),
            default=0.0,
        )
        - UNKNOWN_PENALTY
    )
    weight = (
        col("right")
        if model.is_bpe
        else coalesce("score", lit(unknown_score).cast("float")).alias("score")
    )
    return struct(
        "end",
        coalesce("time", lit(0)).alias("time"),
        "length",
        weight,
        code.alias("code"),
    )


def _viterbi(edges: Column, model: PieceModel, max_piece_len: int) -> Column:
    """Find the best path by folding over the sorted edges.

    The state is a list of positions, most recent first. Each position holds its history of best incoming
    steps, also most recent first, each with its full path. The first edge into a position is always the
    single-character edge, which initializes it. Spark copies the state at every edge, so positions more
    than ``max_piece_len`` characters back are pruned.
    """
    total_field = "" if model.is_bpe else "0F AS total,"
    initial_state = expr(
        f"array(array(struct(0L AS time, 0 AS length, {total_field} X'' AS path)))"
    )

    def relax_edge(positions: Column, edge: Column) -> Column:
        def extend_path(prev_step: Column) -> Column:
            score_fields = (
                []
                if model.is_bpe
                else [(prev_step["total"] + edge["score"]).alias("total")]
            )
            path = concat(prev_step["path"], edge["code"]).alias("path")
            return struct(
                edge["time"].alias("time"),
                edge["length"].alias("length"),
                *score_fields,
                path,
            )

        steps = positions[0]
        start_step = positions[edge["length"]][0]
        is_better = (
            _merges(positions, edge)
            if model.is_bpe
            else start_step["total"] + edge["score"] >= steps[0]["total"]
        )
        reachable = when(size(positions) <= max_piece_len, positions).otherwise(
            F.slice(positions, 1, max_piece_len)
        )
        advanced_state = array_prepend(reachable, array(extend_path(steps[0])))
        improved_state = array_prepend(
            F.slice(positions, 2, max_piece_len),
            array_prepend(steps, extend_path(start_step)),
        )
        return (
            when(edge["length"] == 1, advanced_state)
            .when(is_better, improved_state)
            .otherwise(positions)
        )

    return aggregate(
        edges, initial_state, relax_edge, lambda positions: positions[0][0]["path"]
    )


def _merges(positions: Column, edge: Column) -> Column:
    """Check whether the left and right parts of the edge's piece are adjacent at merge time."""
    merge_time = edge["time"] + edge["right"].cast("long") * TIME_FIELD
    left = F.filter(positions[edge["right"]], lambda step: step["time"] < merge_time)[0]
    return (edge["right"] == positions[0][0]["length"]) & (
        left["length"] == edge["length"] - edge["right"]
    )
