"""Partition large numbers of narrow rows by key, shuffling them as compressed Arrow bundles."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from reelrank.model.kernels import Batches

_ROWS_PER_PORTION = 1_000_000


def map_by_key(
    df: DataFrame,
    keys: Sequence[str],
    n_partitions: int,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Compute ``df.repartition(n_partitions, *keys).mapInArrow(func, schema)`` with less memory.

    A map task writing to hundreds of partitions buffers all its rows until it finishes. As
    individual rows, a file split's ratings take ten times the split's size; compressed bundles
    stay close to that size.
    """
    return (
        df.withColumn("_task", pmod(F.hash(*keys), lit(n_partitions)))
        .mapInArrow(_pack_bundles, "task INT, bundle BINARY")
        .repartitionById(n_partitions, "task")
        .mapInArrow(lambda bundles: func(_unpack_bundles(bundles)), schema)
    )


def _pack_bundles(batches: Batches) -> Batches:
    for chunk in _buffer_batches(batches):
        partition_ids, sizes = np.unique(chunk["_task"].to_numpy(), return_counts=True)
        rows = chunk.sort_by("_task").drop_columns("_task")
        bundles = [
            _compress(rows[end - size : end])
            for size, end in zip(sizes, sizes.cumsum())
        ]
        yield pa.record_batch({"task": partition_ids, "bundle": bundles})


def _buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= _ROWS_PER_PORTION:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _compress(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack_bundles(batches: Batches) -> Batches:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for bundle in batch["bundle"]:
            yield from pa.ipc.open_stream(bundle.as_buffer(), options=options)
