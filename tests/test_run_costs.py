"""Performance regression tests for the steps that process every feed item or every stressed value."""

import hashlib
import tracemalloc

import numpy as np

from brinkwatch.operators.stress import distribution
from brinkwatch.operators.stress.shocks import ScenarioBlock, stressed_z
from brinkwatch.plans.delivery import Delivery
from tests.builders import make_statement_item
from tests.support import get_query_plan
from tests.test_accounting import make_feed_job


def test_load_totals_avoid_per_row_decimals_and_load_id_checksums_all_items(
    spark, tmp_path, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    items = [
        make_statement_item(ticker, "revenue", "1")
        for ticker in ["A"] * 20 + ["X", None]
    ] * 2
    delivery = Delivery.read(make_feed_job(spark, tmp_path, items))
    assert plans and not any(
        "decimal" in plan or "CollectMetrics" in plan for plan in plans
    )
    (checksum,) = delivery.items.selectExpr(
        "sum(CAST(xxhash64(item_id, fetch_id) AS DECIMAL(20)))"
    ).first()
    assert (
        delivery.load_id == hashlib.sha256(f"44 {checksum}".encode()).hexdigest()[:16]
    )
    assert delivery.totals == {"n_read": 44, "n_usable": 40, "n_rejected": 4}
    assert sorted(row.reason for row in delivery.rejected.collect()) == [
        "no_ticker",
        "unlisted_ticker",
    ]


def test_histogram_avoids_copying_stressed_values():
    rng = np.random.default_rng(5)
    terms = rng.random((6, 5))
    scenario = ScenarioBlock("Any", np.arange(10_000), rng.random((3, 10_000)), 10_000)
    tracemalloc.start()
    histogram = distribution._compute_histogram(terms, scenario, 50)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    z = stressed_z(terms, scenario.factors)
    assert peak_bytes < 3 * z.nbytes
    assert histogram[:, 2:].tolist() == [
        np.histogram(values, 50)[0].tolist() for values in z
    ]
