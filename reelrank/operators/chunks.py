"""Helpers for lines that arrive in order, chunk by chunk, as they do from a text file scan."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_KEYS = ["file_name", "chunk"]


def with_chunk_starts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.BooleanArray]]:
    """Yield each non-empty batch with a boolean mask marking the first line of each chunk."""
    prev_key = None
    for batch in filter(len, batches):
        files, chunks = (batch[name] for name in CHUNK_KEYS)
        first = pa.array([(files[0], chunks[0]) != prev_key])
        rest = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(chunks[1:], chunks[:-1])
        )
        prev_key = files[-1], chunks[-1]
        yield batch, pa.concat_arrays([first, rest])


def skip_header_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's first line, regardless of content, and return only ``line_text``."""

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, is_chunk_start in with_chunk_starts(batches):
            is_file_start = pc.and_(is_chunk_start, pc.equal(batch["chunk"], 0))
            yield batch.select(["line_text"]).filter(pc.invert(is_file_start))

    return lines.select(*CHUNK_KEYS, "line_text").mapInArrow(
        drop_headers, "line_text STRING"
    )
