"""Parse block-formatted ratings: an ``item:`` header followed by ``user,rating,date`` lines.

A line's item depends on the preceding lines, but a window over a whole file would run in a single
task. Headers are therefore forward-filled in two passes. The first looks only at headers and fills
them across chunks, using a summary with one row per chunk. The second fills them within each chunk,
in the task that reads it.

The input schema is (file_name, chunk, line_no, line_text). ``chunk`` must increase within a file,
and ``line_no`` within a chunk.
"""

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    last,
    left,
    length,
    lit,
    max_by,
    raise_error,
    split,
    struct,
    when,
)

from reelrank import defaults
from reelrank.functions.columns import all_not_null, compute_once
from reelrank.functions.parsing import parse_dashed_day, parse_id, parse_rating
from reelrank.operators.chunks import CHUNK_KEYS, with_chunk_starts
from reelrank.operators.ratings import RATING_COLUMNS, drop_incomplete
from reelrank.sizing import broadcast_if_small

# Enough for about 250 TB of input at the default split size.
_MAX_BROADCAST_CHUNKS = 2_000_000


def with_chunks(lines: DataFrame, lines_per_chunk: int = 1 << 15) -> DataFrame:
    """Assign each line to a fixed-size ``chunk`` based on its line number."""
    return lines.withColumn("chunk", floor(col("line_no") / lines_per_chunk))


def parse_block_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns. Missing or malformed fields become null."""
    fields = col("fields")
    return lines.withColumn("fields", split("line_text", ",", 3)).select(
        *CHUNK_KEYS,
        "line_no",
        _is_header().alias("is_header"),
        _parse_header().alias("header"),
        compute_once(
            user_id=parse_id(get(fields, 0)),
            rating=parse_rating(get(fields, 1)),
            rated_on=parse_dashed_day(get(fields, 2)),
        ),
    )


def fill_block_header(
    lines: DataFrame,
    predicate: Column | None = None,
    source_file: Column | str = "file_name",
    in_order: bool = False,
) -> DataFrame:
    """Parse each line and forward-fill ``item_id`` and ``header_line`` from the preceding header.

    A malformed header still starts a new block, whose lines get a null item_id. ``predicate``
    filters non-header lines only. ``source_file`` identifies a chunk's original file when
    ``file_name`` is just one of that file's ordered parts. Set ``in_order`` to skip the shuffle if
    the lines already arrive in order, chunk by chunk, as they do from a file scan.
    """
    parsed = parse_block_lines(lines)
    if predicate is not None:
        parsed = parsed.filter(col("is_header") | predicate)
    if not in_order:
        parsed = parsed.repartition(*CHUNK_KEYS).sortWithinPartitions(
            *CHUNK_KEYS, "line_no"
        )

    prev_headers = broadcast_if_small(
        _get_preceding_headers(lines, source_file), _MAX_BROADCAST_CHUNKS
    )
    error = raise_error(
        "the files, or their splits, changed while they were being read"
    )
    header = when(col("is_known"), coalesce("header", "inherited")).otherwise(error)
    return (
        parsed.mapInArrow(_forward_fill_headers, parsed.schema)
        .join(prev_headers, CHUNK_KEYS, "left")
        .withColumn("header", header)
        .select(*parsed.drop("header").columns, "header.*")
    )


def parse_block_ratings(
    lines: DataFrame,
    cutoff: date | None = None,
    source_file: Column | str = "file_name",
    in_order: bool = False,
) -> DataFrame:
    """Return the valid ratings dated after ``cutoff``, with their file_name and line_no."""
    date_filter = (
        col("rated_on").isNotNull() if cutoff is None else col("rated_on") > cutoff
    )
    filled = fill_block_header(lines, date_filter, source_file, in_order)
    return drop_incomplete(filled).select("file_name", "line_no", *RATING_COLUMNS)


def audit_blocks(lines: DataFrame, cutoff: date = defaults.CUTOFF_DATE) -> DataFrame:
    """Count the header, kept, outdated and rejected lines in each file.

    ``line_no`` must be consecutive within each file.
    """
    filled = fill_block_header(lines)
    is_header = col("is_header")
    is_valid = all_not_null(RATING_COLUMNS)
    is_recent = col("rated_on") > cutoff
    is_first_in_block = col("line_no") == col("header_line") + 1
    return filled.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(is_header).alias("n_headers"),
        count_if(is_header & col("item_id").isNull()).alias("n_bad_headers"),
        (count_if(is_header) - count_if(is_first_in_block)).alias("n_empty_blocks"),
        count_if(is_valid & is_recent).alias("n_kept"),
        count_if(is_valid & ~is_recent).alias("n_old"),
        count_if(~is_valid & ~is_header).alias("n_rejected"),
    )


def _is_header() -> Column:
    return col("line_text").contains(":")


def _parse_header() -> Column:
    item_id = parse_id(left("line_text", length("line_text") - 1)).alias("item_id")
    return when(_is_header(), struct(col("line_no").alias("header_line"), item_id))


def _get_preceding_headers(lines: DataFrame, source_file: Column | str) -> DataFrame:
    """For each chunk, return the last header in the preceding chunks of the same file."""
    preceding_chunks = (
        Window.partitionBy(source_file)
        .orderBy(*CHUNK_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_header = last("header", ignorenulls=True).over(preceding_chunks)
    header_line = col("header.header_line")
    item_id = col("header.item_id")
    last_header = struct(
        F.max(header_line).alias("header_line"),
        max_by(item_id, header_line).alias("item_id"),
    )
    return (
        lines.withColumn("header", _parse_header())
        .groupBy(*CHUNK_KEYS)
        .agg(when(count("header") > 0, last_header).alias("header"))
        .select(
            *CHUNK_KEYS, prev_header.alias("inherited"), lit(True).alias("is_known")
        )
    )


def _forward_fill_headers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Forward-fill the ``header`` column within each chunk."""
    last_header = None
    for batch, is_chunk_start in with_chunk_starts(batches):
        headers = batch["header"]
        is_run_start = pc.or_(is_chunk_start, headers.is_valid())
        values = pa.concat_arrays(
            [last_header or pa.nulls(1, headers.type), headers.filter(is_run_start)]
        )
        filled = values.take(pc.cumulative_sum(is_run_start.cast(pa.int32())))
        last_header = filled[-1:]
        yield batch.set_column(batch.schema.get_field_index("header"), "header", filled)
