"""Job context shared by all pipelines: inputs, warehouse and settings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.operators.stress import draws
from brinkwatch.parameters import DEFAULT_SETTINGS, Settings
from brinkwatch.sources.inputs import InputFolder, Statements
from brinkwatch.sources.publication import DatasetPublisher
from brinkwatch.sources.schemas import (
    COMPANIES,
    SCENARIOS,
    STATEMENT_TABLES,
    SUPPLIED_SHOCKS,
    UNREADABLE_RECORDS,
    TableSchema,
)
from brinkwatch.sources.scratch import create_scratch_folder
from brinkwatch.sources.warehouse import TableChange, Upsert, Warehouse, create_empty_df


def get_chart_publication(warehouse: Warehouse) -> DatasetPublisher:
    """Return the publisher for a warehouse's chart datasets."""
    return DatasetPublisher(warehouse.spark, warehouse.folder / "charts")


@dataclass(frozen=True)
class Job:
    """A job's input folder, output warehouse and model settings. The input folder is never modified."""

    inputs: InputFolder
    warehouse: Warehouse
    settings: Settings = DEFAULT_SETTINGS

    @classmethod
    def between(
        cls,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        settings: Settings = DEFAULT_SETTINGS,
        overrides: str | None = None,
    ) -> "Job":
        inputs = InputFolder(spark, input_path, overrides)
        return cls(
            inputs, Warehouse(spark, output_path, inputs.statement_bytes), settings
        )

    @classmethod
    def trial(
        cls, spark: SparkSession, input_path: str, settings: Settings = DEFAULT_SETTINGS
    ) -> "Job":
        """Create a job with a new temporary warehouse, kept in the shared scratch folder until the application ends."""
        return cls.between(
            spark, input_path, create_scratch_folder(spark).path, settings
        )

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    @property
    def charts(self) -> DatasetPublisher:
        return get_chart_publication(self.warehouse)

    def companies(self) -> DataFrame:
        return self.inputs.read(COMPANIES)

    def statements(self) -> Statements:
        """Read the statement tables from the warehouse, falling back to the input folder before the first load."""
        stored_tables = self.warehouse.tables()
        return Statements(
            *(
                (self.warehouse if t.name in stored_tables else self.inputs).read(t)
                for t in STATEMENT_TABLES
            )
        )

    def opening_rows(self, table: TableSchema) -> DataFrame | None:
        """Read the initial rows for a new warehouse table from the input folder, or return None if it has no such table."""
        return self.inputs.read(table) if self.inputs.has(table) else None

    def opening_statements(self) -> Statements:
        """Return the initial statement tables, as they were before any load."""
        read_table = self.inputs.read
        has_table = self.inputs.has
        return Statements(
            *(
                (
                    read_table(table)
                    if has_table(table)
                    else create_empty_df(self.spark, table)
                )
                for table in STATEMENT_TABLES
            )
        )

    def quarantine(self) -> list[TableChange]:
        """Return the upsert, if any, that quarantines malformed records from all inputs this job has read so far."""
        malformed_df = self.inputs.unreadable()
        return (
            [] if malformed_df is None else [Upsert(UNREADABLE_RECORDS, malformed_df)]
        )

    def scenario_names(self) -> DataFrame:
        """Return the scenario names covered by `shocks`. Any other scenario in the warehouse has been retired."""
        source_df = (
            self.inputs.read(SUPPLIED_SHOCKS)
            if self.settings.shock_source == "supplied"
            else self.scenarios()
        )
        return source_df.select("scenario").distinct()

    def scenarios(self) -> DataFrame:
        return (
            self.inputs.read(SCENARIOS)
            if self.inputs.has(SCENARIOS)
            else draws.create_default_scenarios(self.spark)
        )

    def shocks(self) -> DataFrame:
        """Read or generate the shock table, depending on `settings.shock_source`."""
        if self.settings.shock_source == "supplied":
            return self.inputs.read(SUPPLIED_SHOCKS)
        generate_draws = (
            draws.fat_tailed_draws
            if self.settings.shock_source == "fat_tailed"
            else draws.normal_draws
        )
        return generate_draws(self.scenarios(), self.settings.simulation)
