"""Publish results as plain Parquet directories, one per dataset, for consumers outside the warehouse."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.session import run_concurrently
from brinkwatch.sources.files import HadoopFolder, ScratchFolder

# Maps each script's file name to its CREATE VIEW template and the SQL dialect's escape sequence for a single quote.
_VIEW_SCRIPTS = {
    "duckdb_views.sql": (
        "CREATE OR REPLACE VIEW {name} AS FROM read_parquet('{path}/*.parquet');\n",
        "''",
    ),
    "spark_views.sql": (
        "CREATE OR REPLACE TEMPORARY VIEW {name} USING parquet OPTIONS (path '{path}');\n",
        "\\'",
    ),
}


class DatasetPublisher:
    """Publishes and reads datasets stored at `<root>/<name>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, root)

    def has(self, name: str) -> bool:
        return self.folder.exists(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folder.pattern(name))

    def create_views(self, *names: str) -> None:
        """Register each dataset as a temporary view in this session."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def replace(self, datasets: Mapping[str, DataFrame]) -> None:
        """Publish the datasets and their view scripts, replacing any previous versions.

        All output is staged first and then renamed into place, so a failure leaves the previous publication intact.
        Replaced versions are archived under `_superseded`, just as the warehouse retains its history.
        """
        staging = ScratchFolder(self.spark, self.folder / "_staging")
        try:
            run_concurrently(
                self.spark,
                [
                    partial(df.write.parquet, staging / name)
                    for name, df in datasets.items()
                ],
            )
            for script, (template, escaped_quote) in _VIEW_SCRIPTS.items():
                paths = {
                    name: self.folder.uri(name)
                    .removeprefix("file:")
                    .replace("'", escaped_quote)
                    for name in datasets
                }
                staging.publish_text(
                    script,
                    "".join(
                        template.format(name=n, path=path) for n, path in paths.items()
                    ),
                )
            self._switch(
                staging.path.removeprefix(f"{self.folder.path}/"),
                [*datasets, *_VIEW_SCRIPTS],
            )
        finally:
            staging.discard()

    def _switch(self, staging_dir: str, names: list[str]) -> None:
        archive_dir = f"_superseded/{uuid.uuid4().hex}"
        completed_moves = []
        try:
            for name in names:
                moves = [(f"{staging_dir}/{name}", name)]
                if self.has(name):
                    self.folder.make(archive_dir)
                    moves.insert(0, (name, f"{archive_dir}/{name}"))
                for move in moves:
                    self.folder.move(*move)
                    completed_moves.append(move)
        except BaseException:
            for source, target in reversed(completed_moves):
                self.folder.move(target, source)
            raise
