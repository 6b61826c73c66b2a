"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are separated by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CONVERSION_BATCH_ROWS = 64


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs. Only equal texts share a key."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points in `text` that match the regex character class `[char_class]`."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it for every element of any array function that uses it.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join `lookup_df` on its `key` column, which must be unique, and add its other columns."""
    struct_name = unique_column_name(df, "facts")
    struct_col = F.col(struct_name)
    return (
        df.join(
            lookup_df.select(F.struct("*").alias(struct_name)),
            key == struct_col["key"],
            "left",
        )
        .withColumns(
            {name: struct_col[name] for name in lookup_df.columns if name != "key"}
        )
        .drop(struct_name)
    )


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a scalar Python function as an Arrow UDF with the given DDL return type."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (func(*(value.as_py() for value in row)) for row in zip(*columns))
        # Convert in small batches, since Python objects use far more memory than Arrow arrays.
        batches = iter(lambda: list(islice(results, _CONVERSION_BATCH_ROWS)), [])
        arrays = [pa.array(batch, arrow_type) for batch in batches]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)
