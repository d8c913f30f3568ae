"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.sources.files import ScratchFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by `spark.checkpoint.dir`. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="brinkwatch-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a scratch directory on shared storage for the lifetime of this application."""
    return ScratchFolder(spark, get_checkpoint_dir(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage. Use for results that are reused or must not be recomputed."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


class ParquetCheckpointer:
    """Checkpoints a DataFrame between loop iterations as Parquet on shared storage, keeping only the latest copy.

    A native checkpoint inherits the planner's size estimate, which every join multiplies. When a loop joins a table to
    its own aggregates, the estimate's digit count doubles with each join until query planning hangs. Reading back from
    Parquet resets the estimate to the actual size.
    """

    def __init__(self):
        self._folder: ScratchFolder | None = None

    def hand_on(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame and read it back. The previous checkpoint is deleted and can no longer be read."""
        folder = create_scratch_folder(rows.sparkSession)
        rows.write.parquet(folder / "rows")
        if self._folder:
            self._folder.discard()
        self._folder = folder
        return rows.sparkSession.read.schema(rows.schema).parquet(
            folder.pattern("rows")
        )
