"""Exact candidate generation for boilerplate-heavy documents, using prefix and positional filtering (Xiao et al. 2008).

Shingles are ordered globally by ascending document frequency. A document's suffix weight (`reach`) at a shingle is its
total weight from that shingle onwards. Two documents have no overlap before their first common shingle, so their suffix
weights there give an upper bound on their similarity. A document therefore only needs to be in the buckets of its rarest
shingles, and only where the bound computed with the bucket's maximum suffix weight meets the threshold. Boilerplate
shingles sort last and so produce no buckets.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import double
from brinkwatch.llm.frames import with_arrow_columns
from brinkwatch.llm.probminhash import WeightedSets
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.sources.scratch import materialize


def _explode_shingles(
    texts: DataFrame, shingle_fn: Callable[[pa.Array], WeightedSets]
) -> DataFrame:
    def compute_shingles(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = shingle_fn(batch["text"])
        return [
            pa.ListArray.from_arrays(sets.bounds, values)
            for values in (sets.elements.view("i8"), sets.weights)
        ]

    keyed_texts = texts.selectExpr("doc_id", "xxhash64(doc_id, text) AS holder", "text")
    shingled = with_arrow_columns(
        keyed_texts,
        "shingle array<long>, weight array<double>",
        compute_shingles,
        drop=["text"],
    )
    return shingled.selectExpr(
        "doc_id", "holder", "inline(arrays_zip(shingle, weight))"
    )


def prefix_buckets(
    texts: DataFrame, shingle_fn: Callable[[pa.Array], WeightedSets], threshold: float
) -> DataFrame:
    """Return (`bucket`, `doc_id`) rows such that any two texts with probability Jaccard >= `threshold` share a bucket.

    `texts` must be a materialised table of distinct (`doc_id`, `text`) rows. Each output row also has the bucket's
    `leader`, the member with the largest suffix weight, and an upper `bound` on the document's similarity to it.
    """
    shingles = _explode_shingles(texts, shingle_fn)
    threshold_sql = double(threshold)
    # Shingles that occur in exactly the same documents are interchangeable, so they share one bucket.
    shingle_stats = shingles.groupBy("shingle").agg(
        *exprs("count(*) AS n", "bit_xor(holder) AS bucket")
    )
    shared_shingles = skew_aware_join(
        shingles, materialize(shingle_stats.where("n > 1")), ["shingle"]
    )
    weights = shared_shingles.groupBy("doc_id", "holder", "n", "bucket").agg(
        *exprs("sum(weight) AS weight")
    )
    suffix_weight_expr = "sum(weight) OVER (PARTITION BY doc_id, holder ORDER BY n DESC, bucket) AS reach"
    prefixes = materialize(
        weights.selectExpr("doc_id", "bucket", suffix_weight_expr).where(
            f"reach >= {threshold_sql}"
        )
    )

    leaders = prefixes.groupBy("bucket").agg(
        *exprs("max(reach) AS most", "min_by(doc_id, (-reach, doc_id)) AS leader")
    )
    candidates = skew_aware_join(prefixes, materialize(leaders), ["bucket"]).selectExpr(
        "bucket",
        "doc_id",
        "leader",
        "reach * most / (reach + most - reach * most) AS bound",
    )
    return candidates.where(f"bound >= {threshold_sql}")
