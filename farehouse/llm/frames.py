"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    transform,
)
from pyspark.sql.types import StructType

from farehouse.llm.arrays import SLICE_BYTES, iter_slices

# Maximum number of ids to broadcast (16 MB of keys).
BROADCAST_IDS = 2_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any existing columns with the same name."""
    temp_col = unique_column_name(df, "_fields")
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            name: col(temp_col)[name]
            for name in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def carried(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns and pack the rest into a struct, encoding field names to avoid collisions and quoting."""
    packed_cols = [
        col(_quote_identifier(name)).alias(_encode_field_name(name))
        for name in df.drop(*names).columns
    ]
    return df.select(
        *[col(name).alias(name) for name in names],
        F.struct(lit(True), *packed_cols).alias("carried"),
    )


def unpack_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Reverse :func:`carried` by selecting the named columns, whether packed or top-level."""
    packed_names = df.schema["carried"].dataType.names
    return df.select(
        [
            col(
                f"carried.{_encode_field_name(n)}"
                if _encode_field_name(n) in packed_names
                else n
            ).alias(n)
            for n in names
        ]
    )


def _encode_field_name(name: str) -> str:
    return f"x{name.encode().hex()}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a size is already configured.

    With the default of 64 MB, each task holds several copies of a batch that large in off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with small batches."""
    use_small_batches(df.sparkSession)
    return df.mapInArrow(func, schema)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a string or array column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, size):
                yield func(batch[batch_slice])
        pa.default_memory_pool().release_unused()

    use_small_batches(SparkSession.active())
    # Mark as nondeterministic; otherwise a filter on the result is pushed down and the UDF runs twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the lambdas in ``body`` reference it."""
    return transform(array(value), lambda x: body(x))[0]


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``, with a broadcast join if ``ids`` is small, else a shuffle join."""
    ids = ids.select("doc_id")
    return docs.join(
        broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi"
    )


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def estimate_num_partitions(
    spark: SparkSession, total_bytes: int, bytes_each: int
) -> int:
    """Return the session's shuffle partition count, increased if partitions would exceed ``bytes_each`` bytes."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_bytes / bytes_each),
    )
