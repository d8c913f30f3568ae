"""Stream files from a landing directory and commit each micro-batch to a warehouse."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brinkwatch.sources.files import HadoopFolder
from brinkwatch.sources.schemas import TableSchema
from brinkwatch.sources.scratch import create_scratch_folder
from brinkwatch.sources.warehouse import TableChange, Warehouse

BatchHandler = Callable[[DataFrame], list[TableChange]]


@dataclass(frozen=True)
class Inbox:
    """A landing directory whose Parquet files are read recursively from `<path>/<table name>`.

    With a trigger `interval` such as '1 minute', streams keep running. Otherwise they process available files and stop.
    """

    path: str
    interval: str | None = None
    files_per_batch: int = 1_000

    def stream(self, spark: SparkSession, table: TableSchema) -> DataFrame:
        folder = HadoopFolder(spark, self.path)
        folder.make(table.name)
        reader = spark.readStream.schema(table.ddl)
        # By default Spark ignores files over a week older than the newest, which could skip a moved-in backfill.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )
        return reader.parquet(folder / table.name)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        warehouse: Warehouse,
        batch_handler: BatchHandler,
    ) -> StreamingQuery:
        """Start or resume a stateless stream, committing the changes `batch_handler` returns for each micro-batch."""
        return self._start(
            name,
            stream_df,
            warehouse,
            lambda batch_df, _: warehouse.commit(batch_handler(batch_df)),
        )

    def start_stateful(
        self,
        name: str,
        stream_df: DataFrame,
        warehouse: Warehouse,
        batch_handler: BatchHandler,
    ) -> StreamingQuery:
        """Like `start`, but for the updated rows of a streaming aggregation.

        Each micro-batch is staged in scratch files first, so stateful operators run only once even if it is reread.
        """

        def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
            staging = create_scratch_folder(warehouse.spark)
            try:
                batch_df.write.parquet(staging / "batch")
                warehouse.commit(
                    batch_handler(
                        warehouse.spark.read.schema(batch_df.schema).parquet(
                            staging / "batch"
                        )
                    )
                )
            finally:
                staging.discard()

        return self._start(name, stream_df, warehouse, commit_batch)

    def _start(
        self,
        name: str,
        stream_df: DataFrame,
        warehouse: Warehouse,
        commit_batch: Callable,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=warehouse.folder / f"_streams/{name}")


def get_affected_rows(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key_column: str,
    max_filter_keys: int = 1_000,
) -> DataFrame:
    """Return the existing rows whose value of `key_column`, the table's leading key column, appears in the batch.

    Small key sets are pushed down as an IN filter, which lets the scan skip the pages of all other keys.
    """
    keys_df = batch_df.select(key_column).dropna().distinct()
    key_values = [value for (value,) in keys_df.take(max_filter_keys + 1)]
    if len(key_values) > max_filter_keys:
        return existing_df.join(keys_df, key_column, "left_semi")
    return existing_df.where(existing_df[key_column].isin(key_values))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all of a job's streaming queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
