"""Multi-pass message passing for corpus-wide word lookups, without shuffling one row per word.

A *block* holds the rows of one input partition. Blocks are compressed and shuffled once, and Spark
reuses that exchange for every pass. Each pass sends requests to buckets, batched into one *message*
per (block, bucket) pair, and the responses are grouped with the block in the next pass. Responses
are keyed by value rather than position, so they remain valid if a retried task reads its rows in a
different order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from farehouse.llm.arrays import (
    from_byte_buffer,
    run_start_mask,
    to_byte_buffer,
    split_batches,
)
from farehouse.llm.frames import map_batches

MESSAGE_SCHEMA = "address int, sender int, payload binary"
# Sentinel sender for messages that hold an address's local data, such as the rows of a block.
SELF_SENDER = -1

Batches = Iterable[pa.RecordBatch]


def _build_message_batch(
    addresses: np.ndarray, sender: int, payloads: pa.Array
) -> pa.RecordBatch:
    columns = [
        addresses.astype(np.int32),
        np.full(len(addresses), sender, np.int32),
        payloads.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["address", "sender", "payload"])


def pack_messages(
    items: pa.Array, addresses: np.ndarray, sender: int
) -> pa.RecordBatch:
    """Build one message per address, concatenating that address's byte strings into the payload."""
    order = np.argsort(addresses)
    data, offsets = to_byte_buffer(items.take(order))
    group_starts = np.flatnonzero(run_start_mask(addresses[order]))
    return _build_message_batch(
        addresses[order[group_starts]],
        sender,
        from_byte_buffer(data, offsets[np.append(group_starts, len(order))]),
    )


def pack_records(
    records: np.ndarray, addresses: np.ndarray, sender: int
) -> pa.RecordBatch:
    """Pack fixed-width records into one message per address using :func:`pack_messages`."""
    return pack_messages(
        from_byte_buffer(
            records.tobytes(), np.arange(len(records) + 1) * records.itemsize
        ),
        addresses,
        sender,
    )


def unpack_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize message payloads, returning the records and the sender of each record."""
    data, offsets = to_byte_buffer(messages["payload"])
    return data.copy().view(dtype), np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize
    )


class Blocks:
    """Compressed blocks of a DataFrame with a ``text`` column. ``preprocess`` transforms the text before packing."""

    def __init__(
        self,
        df: DataFrame,
        num_partitions: int,
        preprocess: Callable[[pa.Array], pa.Array] | None = None,
    ):
        def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcWriteOptions(
                compression=pa.Codec("zstd", 3), use_threads=False
            )
            for tagged_batch in split_batches(batches):
                block_id = tagged_batch["block"][:1].to_numpy()
                batch = tagged_batch.drop_columns("block")
                batch = (
                    with_columns(batch, text=preprocess(batch["text"]))
                    if preprocess
                    else batch
                )
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                yield _build_message_batch(
                    block_id, SELF_SENDER, pa.array([sink.getvalue().to_pybytes()])
                )

        self.partitions = num_partitions
        self.parcels = map_batches(
            df.withColumn("block", spark_partition_id()), pack, MESSAGE_SCHEMA
        )

    def deliver(
        self,
        handler: Callable[[int, pa.Table, pa.Table], Batches],
        *message_dfs: DataFrame,
        schema: StructType | str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Call ``handler(address, local_messages, remote_messages)`` once per address."""

        def handle_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from handler(key[0].as_py(), *_split_local_and_remote(batches))
            pa.default_memory_pool().release_unused()

        # Co-partition the inputs so that their union needs no additional shuffle.
        partitioned = reduce(
            DataFrame.unionByName,
            [df.repartition(self.partitions, "address") for df in message_dfs],
        )
        return partitioned.groupBy("address").applyInArrow(handle_group, schema)

    def visit(
        self,
        visitor: Callable[[int, Batches, pa.Table], Batches],
        *response_dfs: DataFrame,
        schema: StructType | str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Call ``visitor(block_id, batches, responses)`` once per block, passing its rows in size-bounded batches."""

        def unpack(
            block_id: int, local_messages: pa.Table, responses: pa.Table
        ) -> Batches:
            batches = (
                pa.ipc.open_stream(payload.as_py()).read_next_batch()
                for payload in local_messages["payload"]
            )
            return visitor(block_id, batches, responses)

        return self.deliver(unpack, self.parcels, *response_dfs, schema=schema)


def _split_local_and_remote(batches: Batches) -> tuple[pa.Table, pa.Table]:
    local_batches, remote_batches = [], []
    for batch in batches:
        is_local = pc.equal(batch["sender"], SELF_SENDER)
        local_batches.append(batch.filter(is_local))
        remote_batches.append(batch.filter(pc.invert(is_local)))
    return pa.Table.from_batches(local_batches), pa.Table.from_batches(remote_batches)


def with_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Add columns to a batch, replacing any existing columns with the same name."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)
