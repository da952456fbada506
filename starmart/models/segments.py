"""Student segmentation by subscription count, progress, diploma rate and experience."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.statistics import fill_statistics
from starmart.plans.checkpoints import Checkpoint, materialize
from starmart.plans.stages import NotConvergedError, run_concurrently
from starmart.warehouse.columns import EXPERIENCE, HAS_DIPLOMA, PROGRESS

SEGMENT_FEATURES = ("subscriptions", "mean_progress", "diploma_rate", "experience")

_EPSILON = 1e-12


def build_student_features(df: DataFrame) -> DataFrame:
    """Compute the four features per student name, imputing missing experience with the median of all rows."""
    (median,) = fill_statistics(df, medians=[EXPERIENCE]).first()
    return (
        df.filter("student IS NOT NULL")
        .groupBy("student")
        .agg(
            F.count("*").alias("subscriptions"),
            F.avg(PROGRESS).alias("mean_progress"),
            F.avg(HAS_DIPLOMA).alias("diploma_rate"),
            F.coalesce(F.max(EXPERIENCE), F.lit(median or 0.0)).alias("experience"),
        )
    )


def segment_students(
    df: DataFrame, num_segments: int = 6, starts: int = 3, max_steps: int = 1000
) -> DataFrame:
    """Return each student's features and k-means segment, clustering on features scaled to unit variance.

    Students with identical features become one weighted point. The lowest-cost model from `starts`
    seeded runs is used. A run converges when no centroid moves by more than 0.01 standard
    deviations, and fails after `max_steps` iterations.
    """
    students = Checkpoint(
        build_student_features(df),
        **{name: F.stddev_pop(name) for name in SEGMENT_FEATURES}
    )
    non_constant_features = [
        name for name in SEGMENT_FEATURES if (students[name] or 0) > _EPSILON
    ]
    if not non_constant_features:
        return students.rows.withColumn("segment", F.lit(0))

    feature_vector = array_to_vector(
        F.array(*(F.col(name) / students[name] for name in non_constant_features))
    )
    points_df = materialize(
        students.rows.groupBy(*SEGMENT_FEATURES).count()
    ).withColumn("features", feature_vector)
    estimators = (
        KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=max_steps,
            tol=0.01,
        )
        for seed in range(starts)
    )
    models = run_concurrently(
        df.sparkSession,
        *(partial(estimator.fit, points_df) for estimator in estimators)
    )
    if any(model.summary.numIter >= max_steps for model in models):
        raise NotConvergedError("k-means", max_steps)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        students.rows.withColumn("features", feature_vector)
    ).drop("features")
