from pathlib import Path

import pytest

from brinkwatch.sources import scratch
from brinkwatch.sources.schemas import define_table
from brinkwatch.sources.warehouse import (
    ConcurrentChangeError,
    Create,
    Patch,
    Replace,
    Upsert,
    Warehouse,
)
from tests.builders import make_df
from tests.support import collect_by_key

PRICES = define_table("prices", ["name"], name="string", price="double")
COSTS = define_table("costs", ["name"], name="string", price="double")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


def make_prices_df(spark, **prices):
    return make_df(spark, PRICES, prices.items()).coalesce(1)


def read_prices(warehouse, table=PRICES) -> dict:
    return {
        name: row.price
        for name, row in collect_by_key(warehouse.read(table), "name").items()
    }


def test_create_applies_schema_and_does_not_overwrite_existing_table(spark, warehouse):
    warehouse.commit([Create(PRICES), Create(COSTS, make_prices_df(spark, a=1))])
    assert warehouse.read(PRICES).dtypes == [("name", "string"), ("price", "double")]
    assert read_prices(warehouse) == {}
    warehouse.commit([Create(COSTS, make_prices_df(spark, b=2))])
    assert read_prices(warehouse, COSTS) == {"a": 1}


def test_upsert_replaces_matched_rows_and_keeps_unmatched_rows(spark, warehouse):
    for _ in range(2):
        warehouse.commit(
            [
                Upsert(
                    PRICES,
                    make_prices_df(spark, b=None, c=3),
                    initial=make_prices_df(spark, a=1, b=2),
                )
            ]
        )
        assert read_prices(warehouse) == {"a": 1, "b": None, "c": 3}


def test_only_large_upsert_rewrites_table(spark, warehouse):
    bulk_prices = {f"n{i}": i / 7 for i in range(5_000)}
    warehouse.commit([Upsert(PRICES, make_prices_df(spark, **bulk_prices))])
    (base_folder,) = warehouse.tables()["prices"]
    warehouse.commit([Upsert(PRICES, make_prices_df(spark, n1=-1, new=2))])
    assert warehouse.tables()["prices"][0] == base_folder
    assert read_prices(warehouse) == bulk_prices | {"n1": -1, "new": 2}
    warehouse.commit([Upsert(PRICES, make_prices_df(spark, **bulk_prices))])
    assert len(warehouse.tables()["prices"]) == 1
    assert read_prices(warehouse) == bulk_prices | {"new": 2}


def test_read_returns_stable_snapshot_usable_in_next_commit(spark, warehouse):
    warehouse.commit([Replace("prices", make_prices_df(spark, a=1))])
    snapshot_df = warehouse.read(PRICES)
    warehouse.commit(
        [
            Replace(
                "prices",
                snapshot_df.selectExpr("upper(name) AS name", "price * 2 AS price"),
            )
        ]
    )
    assert read_prices(warehouse) == {"A": 2}
    assert snapshot_df.first().price == 1


def test_failed_commit_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.commit(
        [
            Upsert(PRICES, make_prices_df(spark, a=1)),
            Upsert(COSTS, make_prices_df(spark, a=1)),
        ]
    )
    failing_df = spark.range(1).selectExpr(
        "'a' AS name", "double(raise_error('disk full')) AS price"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(
            [Upsert(PRICES, make_prices_df(spark, a=2)), Upsert(COSTS, failing_df)]
        )
    reopened = Warehouse(spark, warehouse.folder.path)
    assert read_prices(reopened) == read_prices(reopened, COSTS) == {"a": 1}


def test_commit_is_rejected_on_concurrent_write_conflict(spark, warehouse):
    class ConflictingWarehouse(Warehouse):
        def _apply(self, change, entry):
            warehouse.commit([Upsert(PRICES, make_prices_df(spark, rival=1))])
            return super()._apply(change, entry)

    with pytest.raises(ConcurrentChangeError):
        ConflictingWarehouse(spark, warehouse.folder.path).commit(
            [Upsert(PRICES, make_prices_df(spark, a=1))]
        )
    assert read_prices(warehouse) == {"rival": 1}


@pytest.mark.parametrize(
    ("base_rows", "base_is_rewritten"), [(10, True), (30_000, False)]
)
def test_patches_apply_in_order_and_are_compacted(
    spark, warehouse, base_rows, base_is_rewritten
):
    expected = {f"n{i}": i / 7 for i in range(base_rows)}
    warehouse.commit([Create(PRICES, make_prices_df(spark, **expected))])
    (base_folder,) = warehouse.tables()["prices"]
    for step in range(10):
        updates = {"n9": float(step), f"n{step - 1}": -1.0}
        deleted_key = f"n{step}" if step < 9 else "n2"
        warehouse.commit(
            [
                Patch(
                    PRICES,
                    make_prices_df(spark, **updates),
                    removed=make_prices_df(spark, **{deleted_key: None}),
                )
            ]
        )
        expected |= updates
        del expected[deleted_key]
        if step in (0, 3, 8, 9):
            assert read_prices(warehouse) == expected
    folders = warehouse.tables()["prices"]
    assert len(folders) <= 3
    assert (base_folder not in folders) == base_is_rewritten


def test_table_without_primary_key_is_not_deduplicated(spark, warehouse):
    log_table = define_table("log", [], name="string", price="double")
    for step in range(11):
        warehouse.commit([Patch(log_table, make_prices_df(spark, a=step // 2))])
    assert sorted(row.price for row in warehouse.read(log_table).collect()) == [
        step // 2 for step in range(11)
    ]
    assert len(warehouse.tables()["log"]) <= 3


def test_raises_on_missing_table_and_duplicate_table_in_commit(spark, warehouse):
    with pytest.raises(LookupError, match="prices"):
        warehouse.read(PRICES)
    with pytest.raises(ValueError, match="only once"):
        warehouse.commit([Create(PRICES), Upsert(PRICES, make_prices_df(spark, a=1))])


def test_scratch_folders_use_checkpoint_dir_and_are_deleted_independently(spark):
    retained_folder = scratch.create_scratch_folder(spark)
    discarded_folder = scratch.create_scratch_folder(spark)
    assert retained_folder.path.startswith(scratch.get_checkpoint_dir(spark))
    discarded_folder.discard()
    assert Path(retained_folder.path.removeprefix("file:")).exists()
    assert not Path(discarded_folder.path.removeprefix("file:")).exists()


def test_commits_from_other_writers_are_visible_without_relisting(
    spark, tmp_path, monkeypatch
):
    reader = Warehouse(spark, str(tmp_path))
    writer = Warehouse(spark, str(tmp_path))
    writer.commit([], {"step": 1})
    assert reader.notes()["step"].content == 1
    monkeypatch.setattr(reader.folder, "last_match", None)
    for step in (2, 3):
        writer.commit([], {"step": step})
    assert reader.notes()["step"].content == 3
