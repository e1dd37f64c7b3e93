"""Safe conversions that return null for invalid values, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide
from pyspark.sql.types import StructField


def quote_identifier(name: str) -> str:
    """Quote and escape an arbitrary column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def conversion_sql(field: StructField, target_type: str) -> str:
    """Build SQL that casts a column to ``target_type``. Fractions truncate toward zero; invalid values become null."""
    name = quote_identifier(field.name)
    source_type = field.dataType.simpleString()
    if source_type == target_type:
        return name
    if target_type == "int" and source_type in ("bigint", "double"):
        # try_cast throws and catches an exception per invalid value, which is slow on a column full of NaN.
        return f"CASE WHEN {name} > -2147483649 AND {name} < 2147483648 THEN CAST({name} AS int) END"
    return f"try_cast({name} AS {target_type})"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs({column}) < double('inf') THEN {column} END")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null when the denominator is 0."""
    operands = [
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    ]
    return try_divide(*[operand.cast("double") for operand in operands])
