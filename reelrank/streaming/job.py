"""Shared streaming job that writes to a stored table with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelrank.sources.stored import StoredTable
from reelrank.workspace import temporary_scratch

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob:
    """Writes each batch of ``updates`` to the table in ``folder``, upserting by ``keys`` if given.

    ``to_rows`` takes a batch and its ID and may transform it to a different ``schema``. Spark's
    checkpoint holds the offsets and state; the table tracks its last committed batch, so a batch
    replayed after a restart is not written twice.
    """

    def __init__(
        self,
        updates: DataFrame,
        folder: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        to_rows: Callable[[DataFrame, int], DataFrame] = lambda batch, _: batch,
    ):
        schema = schema or updates.schema
        self.table = StoredTable(updates.sparkSession, f"{folder}/table", schema, keys)
        self._updates = updates
        self._checkpoint = f"{folder}/checkpoint"
        self._to_rows = to_rows

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start or resume the stream, passing ``trigger`` to ``DataStreamWriter.trigger``.

        ``state_partitions`` cannot be changed after the first start, and each partition writes a
        few files per batch. It defaults to the session's number of shuffle partitions.
        """
        writer = self._updates.writeStream.outputMode("update").foreachBatch(
            self._store
        )
        if trigger:
            writer = writer.trigger(**trigger)
        conf = self.table.spark.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        # A query copies the session config on start, so the setting can be restored afterwards.
        conf.set(_SHUFFLE_PARTITIONS, state_partitions or original_partitions)
        try:
            return writer.start(checkpointLocation=self._checkpoint)
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.version():
            # Consume the replayed batch anyway: Spark commits its state only when it is read.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_scratch(self.table.spark):
            self.table.add(self._to_rows(batch, batch_id), batch_id)
