from pathlib import Path
from urllib.parse import urlparse

from brinkwatch.sources.scratch import ParquetCheckpointer
from tests.support import get_query_plan


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_checkpointer_keeps_only_latest_checkpoint_with_accurate_size_stats(spark):
    checkpointer = ParquetCheckpointer()
    df = checkpointer.hand_on(spark.range(10))
    first_checkpoint_files = get_input_files(df)
    for _ in range(4):
        df = checkpointer.hand_on(
            df.join(df.groupBy("id").count(), "id").selectExpr("id + count AS id")
        )
    assert sorted(row.id for row in df.collect()) == list(range(4, 14))
    assert (
        f"sizeInBytes={sum(path.stat().st_size for path in get_input_files(df))}.0 B"
        in get_query_plan(df, "cost")
    )
    assert first_checkpoint_files and not any(
        path.exists() for path in first_checkpoint_files
    )


def test_checkpointer_handles_empty_dataframe(spark):
    empty_df = ParquetCheckpointer().hand_on(spark.range(0))
    assert (empty_df.columns, empty_df.collect()) == (["id"], [])
