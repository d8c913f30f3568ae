"""Predict next year's credit events from the Z-score plus regularized correction features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from brinkwatch.functions.numbers import double
from brinkwatch.operators.companies import with_sector
from brinkwatch.operators.zscores import RATIOS
from brinkwatch.parameters import ALTMAN_MODEL, ZModel
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY
from brinkwatch.sources.scratch import create_scratch_folder

_RATIO_COLUMNS = [
    *RATIOS,
    "net_profit_margin",
    "return_on_assets",
    "current_ratio",
    "fcf_margin",
]
# To avoid data leakage, a feature may use only the company's own rows up to that year. This excludes the composite
# score, whose scaling depends on later years. asinh compresses outliers without needing fitted clipping bounds.
_CORRECTION_FEATURES = {
    **{f"{name}_level": f"asinh({name})" for name in _RATIO_COLUMNS},
    "z_step": "asinh(coalesce(z_score - lag(z_score) OVER (PARTITION BY ticker ORDER BY year), 0D))",
    "debt_level": "asinh(total_liabilities / total_assets)",
    "size": "log10(total_assets)",
    "has_negative_equity": "double(shareholders_equity < 0)",
    "lacks_market_cap": "double(x4 = 0)",
    "lacks_revenue": "double(revenue = 0)",
}
# Scale up the Z-score so that its coefficient is tiny and barely affected by regularization.
FEATURES = {"z_level": "100D * asinh(z_score)", **_CORRECTION_FEATURES}
_NUM_SECTOR_BUCKETS = 1024


def build_prediction_features(metrics: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the sector and `FEATURES` for every row of a metric panel."""
    features = metrics.selectExpr(
        *COMPANY_YEAR_KEY,
        *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
    )
    return with_sector(features, companies)


def train_event_model(
    labelled_features: DataFrame, penalty: float = 200.0
) -> PipelineModel | None:
    """Fit a logistic regression whose probabilities match the training event rate. Return None for empty input.

    The correction features are standardized and regularized with a ridge `penalty` on the summed loss. With few rows
    the model therefore stays close to the Z-score alone, and the regularization weakens as the row count grows.
    """
    n_rows = labelled_features.count()
    if n_rows == 0:
        return None
    stages = [
        FeatureHasher(
            inputCols=["sector"],
            outputCol="sector_slot",
            numFeatures=_NUM_SECTOR_BUCKETS,
        ),
        VectorAssembler(
            inputCols=[*_CORRECTION_FEATURES, "sector_slot"],
            outputCol="raw_corrections",
        ),
        StandardScaler(inputCol="raw_corrections", outputCol="corrections"),
        VectorAssembler(inputCols=["z_level", "corrections"], outputCol="features"),
        LogisticRegression(
            family="binomial",
            regParam=penalty / n_rows,
            standardization=False,
            tol=1e-4,
        ),
    ]
    # Save and reload the model to drop its training summary. The summary references the SparkSession, which is not
    # serializable once an Observation has been used, as happens in every load.
    path = create_scratch_folder(labelled_features.sparkSession) / "model"
    Pipeline(stages=stages).fit(labelled_features).save(path)
    return PipelineModel.load(path)


def with_event_probability(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `event_probability`, from 0 to 1, to the output of `build_prediction_features`."""
    scored = model.transform(features).withColumn(
        "event_probability", vector_to_array("probability")[1]
    )
    return scored.selectExpr(*features.columns, "event_probability")


def with_fallback_probability(
    features: DataFrame, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Add `event_probability` without training data, as 1 / (1 + e^(Z - limit)), which is 0.5 at the distress limit."""
    odds_against = f"exp(sinh(z_level / 100D) - {double(model.distress_limit)})"
    return features.selectExpr("*", f"1D / (1D + {odds_against}) AS event_probability")
