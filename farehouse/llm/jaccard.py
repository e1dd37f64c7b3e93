"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Exact duplicates collapse into one *node*, whose MinHash signature is split into band keys.
2. The keys are shuffled. Two nodes are candidates if they share a key, that is, an LSH *bucket*.
3. Candidates are grouped into *cells* of bounded size by their largest bucket, with hot buckets
   salted. Each pair of cells that share a bucket is a comparison unit, so a text is shuffled once per
   neighbouring cell rather than once per band or candidate pair.
4. Each unit verifies its candidate pairs on their full n-gram sets. It returns link counts and a
   spanning forest, never the pairs, and the forests are merged into clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    struct,
    substring,
    unhex,
    xxhash64,
)

from farehouse.llm.arrays import (
    distinct,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from farehouse.llm.components import connected_components
from farehouse.llm.frames import (
    sliced_udf,
    map_batches,
    unique_column_name,
    with_fields,
)
from farehouse.llm.minhash import Banding, band_keys
from farehouse.llm.words import shingles, split_words
from farehouse.scratch import Materializer, materialize, temporary_tables

# Per-node overhead added to the n-gram count when sizing cells. Bounds the number of short texts per cell.
NODE_WEIGHT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their word ``n``-gram sets is at least ``threshold``.
    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability, using at most ``max_hashes`` permutations. ``cell_ngrams`` controls the size of
    the comparison units and does not affect the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 256
    cell_ngrams: int = 250_000

    def banding(self) -> Banding:
        return Banding.choose(self.threshold, self.recall, self.max_hashes)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_links`` and ``class_id`` columns.

    ``n_links`` is the number of other rows with a similar text, and ``class_id`` is the minimum
    ``doc_id`` in the row's connected component.

    Words are split on ASCII whitespace and compared without normalization. A text of fewer than ``n``
    words is a single n-gram, so it matches only the same word sequence; null, empty and blank texts
    form one cluster. Duplicate rows are linked to each other. Ids need not be unique, and a cluster
    whose ids are all null has a null ``class_id``.
    """
    join_key = unique_column_name(docs, "_digest")
    cluster_col = unique_column_name(docs, "_class")
    clusters = (
        _build_clusters(docs, similarity)
        .select("digest", struct("class_id", "n_links"))
        .toDF(join_key, cluster_col)
    )
    return with_fields(
        docs.withColumn(join_key, _digest()).join(clusters, join_key), col(cluster_col)
    ).drop(join_key, cluster_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_near_duplicates` cluster: the one with the minimum ``doc_id``.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    join_key = unique_column_name(docs, "_row")
    canonical_keys = (
        _build_clusters(docs, similarity)
        .filter("is_first")
        .select(_row_key(col("digest")).alias(join_key))
    )
    return (
        docs.withColumn(join_key, _row_key(_digest()))
        .dropDuplicates([join_key])
        .join(canonical_keys, join_key, "left_semi")
        .drop(join_key)
    )


def _digest() -> Column:
    return substring(unhex(sha2(coalesce("text", lit("")), 256)), 1, 16)


def _row_key(digest: Column) -> Column:
    return concat(digest, concat_ws("", "doc_id").cast("binary"))


def _build_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``digest``, minimum ``doc_id``, ``class_id``, ``n_links`` and ``is_first`` for each distinct text."""
    with temporary_tables(docs.sparkSession) as checkpoint:
        nodes = checkpoint(_build_nodes(docs, similarity))
        buckets = checkpoint(_shared_buckets(nodes, checkpoint))
        members = checkpoint(
            _assign_cells(nodes, buckets, similarity.cell_ngrams, checkpoint)
        )
        units = _build_comparison_units(
            checkpoint(_build_cells(docs, members)),
            checkpoint(_cell_buckets(members, buckets)),
        )
        verified = checkpoint(
            map_batches(
                units, partial(_verify, similarity), "node long, root long, links long"
            )
        )
        roots = connected_components(verified.filter("root < node"), checkpoint)
        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
        clustered = checkpoint(
            nodes.join(roots, "node", "left")
            .join(link_counts, "node", "left")
            .selectExpr(
                "digest",
                "doc_id",
                "nvl(root, node) AS root",
                "copies - 1 + nvl(links, 0) AS n_links",
            )
        )
        canonical_docs = checkpoint(
            clustered.groupBy("root").agg(
                expr("min(struct(doc_id IS NULL, doc_id, digest)) AS first")
            )
        )
        return materialize(
            clustered.join(canonical_docs, "root").selectExpr(
                "digest",
                "doc_id",
                "first.doc_id AS class_id",
                "n_links",
                "digest = first.digest AS is_first",
            )
        )


def _build_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    banding = similarity.banding()

    def compute_signatures(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingles(split_words(texts), similarity.n)
        keys = band_keys(hashes, offsets, banding).view(np.int64)
        return to_struct_array(
            ngrams=np.diff(offsets),
            bands=to_list_array(keys.ravel(), np.arange(len(offsets)) * banding.bands),
        )

    signature = sliced_udf(compute_signatures, "ngrams long, bands array<long>")("text")
    doc_signatures = docs.select(
        "doc_id", _digest().alias("digest"), signature.alias("signature")
    )
    distinct_texts = doc_signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("signature").alias("signature"),
    )
    return distinct_texts.select(
        monotonically_increasing_id().alias("node"),
        "digest",
        "doc_id",
        "copies",
        "signature.*",
    )


def _shared_buckets(nodes: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return ``(node, bucket, size)`` for buckets that contain more than one node."""
    keys = nodes.select("node", explode("bands").alias("bucket"))
    return keys.join(
        checkpoint(
            keys.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
        ),
        "bucket",
    )


def _assign_cells(
    nodes: DataFrame, buckets: DataFrame, cell_ngrams: int, checkpoint: Materializer
) -> DataFrame:
    """Assign each candidate node to a ``cell`` by its largest bucket, salting hot buckets."""
    largest_buckets = buckets.groupBy("node").agg(
        max_by("bucket", struct("size", "bucket")).alias("home")
    )
    candidates = checkpoint(nodes.join(largest_buckets, "node"))
    salt_counts = checkpoint(
        candidates.groupBy("home").agg(
            ceil(F.sum(col("ngrams") + NODE_WEIGHT) / cell_ngrams).alias("salts")
        )
    )
    return candidates.join(salt_counts, "home").withColumn(
        "cell", xxhash64("home", pmod(xxhash64("digest"), "salts"))
    )


def _build_cells(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Collect each cell's nodes with their texts. Each text comes from one document, even if it has duplicates."""
    keyed_members = members.select(
        _row_key(col("digest")).alias("row"), "cell", "node", "copies", "bands"
    )
    keyed_texts = docs.select(
        _row_key(_digest()).alias("row"), coalesce("text", lit("")).alias("text")
    )
    node = struct("node", "copies", "bands", "text")
    return (
        keyed_texts.join(keyed_members, "row")
        .groupBy("cell")
        .agg(collect_set(node).alias("nodes"))
    )


def _cell_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    return (
        buckets.join(members.select("node", "cell"), "node")
        .select("bucket", "cell")
        .distinct()
    )


def _build_comparison_units(cells: DataFrame, cell_buckets: DataFrame) -> DataFrame:
    """Build one comparison unit per cell and one per pair of cells that share a bucket.

    Each unit has its ``nodes`` and ``second``, the offset of the second cell (0 for a single cell).
    """
    other_buckets = cell_buckets.withColumnRenamed("cell", "other")
    pairs = (
        cell_buckets.join(other_buckets, "bucket")
        .filter("cell < other")
        .select("cell", "other")
        .distinct()
    )
    pairs_with_nodes = pairs.join(cells, "cell").join(
        cells.toDF("other", "other_nodes"), "other"
    )
    cross_cell_units = pairs_with_nodes.select(
        concat("nodes", "other_nodes").alias("nodes"), size("nodes").alias("second")
    )
    return cross_cell_units.unionByName(cells.select("nodes", lit(0).alias("second")))


def _verify(
    similarity: SimilarityConfig, units: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs and yield each linked node's component root and linked row count within each unit.

    The root is the minimum node id reachable through the unit's links.
    """
    for batch in units:
        results = [np.empty((3, 0), np.int64)]
        for unit, second_offset in zip(batch["nodes"], batch["second"].to_pylist()):
            ids = unit.values.field("node").to_numpy()
            row_counts = unit.values.field("copies").to_numpy()
            roots = ids.copy()
            link_counts = np.zeros(len(ids), np.int64)
            for node, neighbours in _similar_pairs(
                unit.values, second_offset, similarity
            ):
                link_counts[node] += row_counts[neighbours].sum()
                link_counts[neighbours] += row_counts[node]
                roots_to_merge = distinct(roots[np.append(neighbours, node)])
                roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge[0]
            results.append(np.stack([ids, roots, link_counts])[:, link_counts > 0])
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), ["node", "root", "links"]
        )


def _similar_pairs(
    nodes: pa.StructArray, second_offset: int, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield node indices with the indices of the nodes that share a band and meet the similarity threshold.

    In a single cell, each node is compared with the later nodes. In a pair of cells, each node of the
    first is compared with the nodes of the second.
    """
    bands = nodes.field("bands").flatten().to_numpy().reshape(len(nodes), -1)
    hashes, offsets = shingles(split_words(nodes.field("text")), similarity.n)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    node_indices, codes = np.divmod(
        distinct(offsets_to_parent_indices(offsets) * len(vocabulary) + codes),
        len(vocabulary),
    )
    sizes = np.bincount(node_indices)
    starts = lengths_to_offsets(sizes)
    node_mask = np.zeros(len(vocabulary), np.int32)
    for node in range(second_offset or len(nodes) - 1):
        search_start = second_offset or node + 1
        candidates = search_start + np.flatnonzero(
            (bands[search_start:] == bands[node]).any(axis=1)
        )
        if len(candidates):
            node_codes = codes[starts[node] : starts[node + 1]]
            node_mask[node_codes] = 1
            candidate_codes = codes[
                concat_ranges(starts[candidates], sizes[candidates])
            ]
            intersection = np.add.reduceat(
                node_mask[candidate_codes], lengths_to_offsets(sizes[candidates])[:-1]
            )
            node_mask[node_codes] = 0
            yield node, candidates[
                intersection / (sizes[node] + sizes[candidates] - intersection)
                >= similarity.threshold
            ]
