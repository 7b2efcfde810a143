"""Helpers for running Arrow UDFs over document text and joining results back to documents."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from reelrank.llm.arrays import slice_by_size

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at a time. Bounds array sizes so they stay in the CPU cache.
CHUNK_BYTES = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_chunks(*texts: pa.Array, most_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``most_bytes`` of text. An oversized row gets its own slice."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() + 1 for column in texts
    )
    return slice_by_size(sizes, most_bytes)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF over chunks of text. Nulls are passed as empty strings."""

    def apply_in_chunks(*texts: pa.Array) -> pa.Array:
        chunks = list(iter_chunks(*texts, most_bytes=chunk_bytes)) or [slice(0, 0)]
        results = [
            func(*(column[chunk].fill_null("") for column in texts)) for chunk in chunks
        ]
        return pa.concat_arrays(results)

    _limit_arrow_batch_size(SparkSession.active())
    udf = arrow_udf(apply_in_chunks, return_type)
    return lambda *texts: udf(*map(make_valid_utf8, texts))


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` after dropping rows with nulls and making ``text`` valid UTF-8."""
    _limit_arrow_batch_size(df.sparkSession)
    return (
        df.dropna().withColumn("text", make_valid_utf8("text")).mapInArrow(func, schema)
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few chunks instead of 64 MB, unless the session sets its own limit.

    Every running task holds several copies of its batch outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, even if a filter uses them."""
    fields = inline(array(struct_col))
    return docs.drop(*docs.select(fields).columns).select("*", fields)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), func)[0]


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def doc_key_columns() -> list[Column]:
    """Return the composite key (``doc_id``, ``text_key``), which tolerates null or duplicate ids."""
    return [col("doc_id"), xxhash64("text").alias("text_key")]


def join_on_doc_key(
    docs: DataFrame, other: DataFrame, struct_name: str, how: str
) -> DataFrame:
    """Join ``other`` on :func:`doc_key_columns`, nesting its columns in ``struct_name``."""
    struct_col = col(struct_name)
    join_condition = col("doc_id").eqNullSafe(struct_col["doc_id"]) & (
        xxhash64("text") == struct_col["text_key"]
    )
    return docs.join(other.select(struct("*").alias(struct_name)), join_condition, how)


def anti_join_on_doc_key(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose key (see :func:`doc_key_columns`) is not in ``doc_keys``."""
    return join_on_doc_key(
        docs, doc_keys, unique_column_name(docs, "listed"), "left_anti"
    )
