"""Archive raw files as a table with one numbered row per line, and restore them.

A single file may make up most of an archive, so each file is restored as a folder of the same name
with numbered part files written in parallel. The readers in this package accept such a folder
wherever they accept a regular file. Each part starts with a header or blank line that those readers
skip, because Spark would strip a byte-order mark from a data line at the start of a part.
"""

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from reelrank import filesystem
from reelrank.sizing import RowsPerTask
from reelrank.workspace import materialize

_LINES_PER_TASK = RowsPerTask(fewest=25_000, most=10_000_000)
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_FILE_PREFIX = "file_name="
_HIDDEN_FILE_PREFIXES = ("_", ".")
_PART_SUFFIX_PATTERN = r"/part=[0-9]+/[^/]+\z"


def source_file_path(path: Column) -> Column:
    """Return the source file path for a part file. Regular file paths are unchanged."""
    return regexp_replace(path, _PART_SUFFIX_PATTERN, "")


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files by input split as (file_name, chunk, line_no, line_text).

    ``file_name`` is the full path and ``chunk`` is the split's offset. ``line_no`` increments from
    an arbitrary start in each split, so it only orders lines within a chunk.
    """
    # Split sizes depend on the core count unless this is set. Pin it to its default so repeated
    # scans of the same files get the same splits, even if executors are added or removed.
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("chunk"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line_text"),
    )


def archive_files(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Read files into rows of file_name, 1-based line_no, and line_text or raw line_bytes."""
    content = (
        col("line_text").cast("binary").alias("line_bytes") if as_bytes else "line_text"
    )
    lines = materialize(
        scan_lines(spark, path).select("file_name", "chunk", "line_no", content)
    )
    source_path = source_file_path(col("file_name"))
    prior_chunks = (
        Window.partitionBy(source_path)
        .orderBy("file_name", "chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_skip = ((col("file_name") != source_path) & (col("chunk") == 0)).cast("int")
    chunk_offsets = (
        lines.groupBy("file_name", "chunk")
        .agg(
            (F.min("line_no") + n_skip).alias("first"),
            (count("*") - n_skip).alias("size"),
        )
        .withColumn(
            "shift", zeroifnull(F.sum("size").over(prior_chunks)) + 1 - col("first")
        )
        .withColumn("name", _uri_basename(source_path))
    )
    return (
        lines.join(chunk_offsets, ["file_name", "chunk"])
        .filter(col("line_no") >= col("first"))
        .selectExpr(
            "name AS file_name", "line_no + shift AS line_no", lines.columns[-1]
        )
    )


def _uri_basename(uri: Column) -> Column:
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))


def restore_files(
    lines: DataFrame,
    folder: str,
    content_column: str = "line_text",
    header: str | None = None,
    lines_per_part: int | None = None,
) -> None:
    """Write ``lines`` (file_name, line_no and ``content_column``) as files in a new folder.

    Text and bytes are written unchanged. If ``header`` is given, it replaces line 1 and starts
    every part, as readers of CSV folders expect. Otherwise, every part starts with a blank line.
    """
    spark = lines.sparkSession
    n_lines = max(1, lines.count())
    n_tasks = _LINES_PER_TASK.tasks_for(spark, n_lines)
    lines_per_part = lines_per_part or math.ceil(n_lines / n_tasks / 2)

    line_index = col("line_no") - 1
    text = col(content_column).cast("string")
    if header is not None:
        text = when(line_index == 0, header).otherwise(text)
    part_header = when(line_index % lines_per_part == 0, f"{header or ''}\n").otherwise(
        ""
    )
    text = concat(part_header, text)
    part_index = floor(line_index / lines_per_part)
    part_name = lpad(part_index.cast("string"), 12, "0")
    partition_id = pmod(F.hash("file_name") + part_index, lit(n_tasks)).cast("int")
    (
        lines.repartitionById(n_tasks, partition_id)
        .select("file_name", part_name.alias("part"), "line_no", text.alias("text"))
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(folder)
    )
    for entry in filesystem.list_names(spark, folder):
        name = _unescape_file_name(entry.removeprefix(_FILE_PREFIX))
        if not name.startswith(_HIDDEN_FILE_PREFIXES):
            filesystem.move(spark, f"{folder}/{entry}", f"{folder}/{name}")


def _unescape_file_name(escaped: str) -> str:
    """Undo Spark's partition name escaping, unless the result is not a valid path component."""
    name = unquote(escaped)
    return escaped if "/" in name or ":" in name else name
