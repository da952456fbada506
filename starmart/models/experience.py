"""Imputation of missing professional experience, based mainly on age."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_literal
from starmart.models.features import AGE_AT_START, FeatureSet, FeatureLimits, clamp
from starmart.operators.projection import union_all
from starmart.plans.checkpoints import materialize
from starmart.plans.stages import NotConvergedError
from starmart.warehouse.columns import EXPERIENCE, ROW_NO, START

_AGE_KNOTS = (21, 24, 30, 45)
_MAX_ITERATIONS = 1000


def impute_experience(
    df: DataFrame, started_before: str, limits: FeatureLimits = FeatureLimits()
) -> DataFrame:
    """Return the `observed`, `estimated` and coalesced (`filled`) experience for each parsed row.

    The model is piecewise linear in age and is fitted on rows with non-null experience that started
    before the cutoff. A dummy row with null features and label 0 keeps the training set non-empty.
    """
    knots = (limits.youngest, *_AGE_KNOTS)
    features = FeatureSet(
        numbers=tuple(
            f"({clamp('age', knot, limits.oldest)} - {knot}) / 10" for knot in knots
        ),
        categories=("industry", "track_name"),
    )
    df = materialize(
        df.selectExpr(
            ROW_NO, EXPERIENCE, START, *features.categories, f"{AGE_AT_START} AS age"
        )
    )
    labeled_df = df.filter(
        F.col(EXPERIENCE).isNotNull()
        & (F.col(START) < timestamp_literal(started_before))
    )
    training_df = union_all(
        [
            labeled_df.selectExpr(
                "*", f"{clamp(EXPERIENCE, 0, limits.longest_career)} AS label"
            ),
            df.sparkSession.sql("SELECT 0D AS label"),
        ]
    )
    regression = LinearRegression(
        solver="l-bfgs",
        regParam=0.01,
        standardization=False,
        tol=1e-4,
        maxIter=_MAX_ITERATIONS,
    )
    model = features.fit(regression, training_df, "label")
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        raise NotConvergedError("the model of experience", _MAX_ITERATIONS)
    return (
        model.transform(df)
        .selectExpr(
            ROW_NO, f"{EXPERIENCE} AS observed", "greatest(prediction, 0D) AS estimated"
        )
        .withColumn("filled", F.coalesce("observed", "estimated"))
    )
