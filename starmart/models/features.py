"""Features defined as SQL expressions, so that a saved model includes its own feature engineering."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.projection import unpivot
from starmart.plans.checkpoints import materialize, scratch_scope
from starmart.warehouse.columns import BIRTH, EXPERIENCE, START

AGE_AT_START = f"datediff(date({START}), date({BIRTH})) / 365.25D"


def clamp(expression: str, lower: float, upper: float) -> str:
    """Clamp a SQL expression to the bounds so that data entry errors can't dominate. Preserves nulls."""
    return f"IF({expression} IS NULL, NULL, greatest({lower}, least({upper}, {expression})))"


@dataclass(frozen=True)
class FeatureLimits:
    """Bounds for numeric features. Out-of-range values are clamped."""

    youngest: float = 15
    oldest: float = 80
    longest_career: float = 60


def _bucket_index(hashed: str) -> Column:
    """Return the bucket index of a hashed categorical column, or -1 for a null input."""
    return F.coalesce(F.get(F.unwrap_udt(hashed)["indices"], 0), F.lit(-1))


class CompactAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Assembles a sparse `features` vector from numeric columns and the hash buckets seen in training.

    Unseen buckets can't receive a weight. MLlib's VectorAssembler would keep them all and list each
    in the column metadata, which is then sent to every task on every training iteration.
    """

    numbers = Param(Params._dummy(), "numbers", "the numeric columns")
    buckets = Param(
        Params._dummy(),
        "buckets",
        "for each hashed column, its used buckets in ascending order",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_columns = self.getOrDefault(self.numbers)
        buckets = self.getOrDefault(self.buckets)
        bucket_arrays = [
            np.array(bucket_ids, np.int32) for bucket_ids in buckets.values()
        ]
        *feature_offsets, num_features = np.cumsum(
            [len(numeric_columns), *map(len, bucket_arrays)]
        )

        @F.arrow_udf(VectorUDT())
        def assemble(*inputs: pa.Array) -> pa.Array:
            columns = [column.to_numpy() for column in inputs]
            num_rows, values = len(columns[0]), columns[: len(numeric_columns)]
            indices = [
                np.full(num_rows, index) for index in range(len(numeric_columns))
            ]
            for column, used_buckets, offset in zip(
                columns[len(numeric_columns) :], bucket_arrays, feature_offsets
            ):
                positions = np.searchsorted(used_buckets, column)
                indices.append(offset + positions)
                values.append(
                    np.searchsorted(used_buckets, column, "right") - positions
                )
            indices, values = np.column_stack(indices).astype(
                np.int32
            ), np.column_stack(values).astype(np.float64)
            nonzero = values != 0
            row_offsets = np.append(0, np.cumsum(nonzero.sum(axis=1))).astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(row_offsets, matrix[nonzero])
                for matrix in (indices, values)
            )
            fields = [
                pa.array(np.zeros(num_rows, np.int8)),
                pa.array(np.full(num_rows, num_features, np.int32)),
                *list_arrays,
            ]
            return pa.StructArray.from_arrays(
                fields, ["type", "size", "indices", "values"]
            )

        return dataset.withColumn(
            "features", assemble(*numeric_columns, *map(_bucket_index, buckets))
        )


def _distinct_values(df: DataFrame, categorical_exprs: dict[str, str]) -> DataFrame:
    """Return one row per distinct value of each categorical feature, with the other columns null.

    The values are materialized because Spark eliminates a `distinct` below duplicate-insensitive
    aggregates, no matter how expensive the operators in between are.
    """
    unpivoted_df = unpivot(
        df,
        {name: F.expr(expr) for name, expr in categorical_exprs.items()},
        "name",
        "value",
    )
    values_df = materialize(unpivoted_df.distinct())
    return values_df.select(
        *(
            F.when(F.col("name") == name, F.col("value")).alias(name)
            for name in categorical_exprs
        )
    )


def _used_buckets(
    values_df: DataFrame, hashers: list[FeatureHasher]
) -> dict[str, list[int]]:
    """Return the sorted bucket indices that each hasher produces for its column of `values_df`."""
    output_columns = [hasher.getOutputCol() for hasher in hashers]
    aggregates = (
        F.sort_array(F.array_remove(F.collect_set(_bucket_index(name)), -1)).alias(name)
        for name in output_columns
    )
    return PipelineModel(hashers).transform(values_df).agg(*aggregates).first().asDict()


@dataclass(frozen=True)
class FeatureSet:
    """Numeric features of roughly unit scale, and categorical features. All are nullable.

    Each categorical feature has its own hash space, which needs no vocabulary and handles unseen
    values. The space has `room_per_value` buckets per distinct value in the training data.
    """

    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    room_per_value: int = 16

    def columns_read(self, df: DataFrame) -> list[str]:
        """Return the columns of `df` referenced by the feature expressions."""
        tokens = set(
            re.findall(r"\w+", " ".join((*self.numbers, *self.categories)).lower())
        )
        return [name for name in df.columns if name.lower() in tokens]

    def stages(self, training_df: DataFrame) -> list[Transformer]:
        """Build the pipeline stages that add the `features` vector."""
        numeric_terms = [
            term
            for expr in self.numbers
            for term in (f"coalesce({expr}, 0)", f"({expr}) IS NULL")
        ]
        numeric_exprs = {
            f"number_{i}": f"double({expr})" for i, expr in enumerate(numeric_terms)
        }
        categorical_exprs = {
            f"category_{i}": f"string({expr})" for i, expr in enumerate(self.categories)
        }
        select_list = ", ".join(
            f"{expr} AS {name}"
            for name, expr in (numeric_exprs | categorical_exprs).items()
        )
        projection = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
        hashers, buckets = (
            self._hashing(training_df, categorical_exprs)
            if categorical_exprs
            else ([], {})
        )
        assembler = CompactAssembler()
        assembler.set(assembler.numbers, list(numeric_exprs))
        assembler.set(assembler.buckets, buckets)
        return [projection, *hashers, assembler]

    def fit(
        self, estimator: Estimator, training_df: DataFrame, *target_columns: str
    ) -> PipelineModel:
        """Fit `estimator` on the feature vectors and `target_columns`, and return the full pipeline.

        MLlib scans its input several times, so the vectors are assembled once and materialized.
        """
        stages = self.stages(training_df)
        vectors_df = materialize(
            PipelineModel(stages)
            .transform(training_df)
            .select("features", *target_columns)
        )
        return PipelineModel([*stages, estimator.fit(vectors_df)])

    def _hashing(
        self, training_df: DataFrame, hashed: dict[str, str]
    ) -> tuple[list[FeatureHasher], dict[str, list[int]]]:
        """Return one hasher per categorical feature, and the buckets used by the training data."""
        with scratch_scope(training_df.sparkSession):
            values_df = _distinct_values(training_df, hashed)
            cardinalities = values_df.agg(*map(F.approx_count_distinct, hashed)).first()
            hashers = [
                FeatureHasher(
                    inputCols=[name],
                    outputCol=f"hashed_{name}",
                    numFeatures=self.room_per_value * cardinality + 1,
                )
                for name, cardinality in zip(hashed, cardinalities)
            ]
            return hashers, _used_buckets(values_df, hashers)


def build_enrolment_features(limits: FeatureLimits) -> FeatureSet:
    """Build the features available at enrolment.

    The end date is excluded to avoid target leakage, as dropping out could change it.
    """
    return FeatureSet(
        numbers=(
            f"{clamp(EXPERIENCE, 0, limits.longest_career)} / 10",
            f"{clamp(AGE_AT_START, limits.youngest, limits.oldest)} / 20 - 1.5",
        ),
        categories=(
            "track_name",
            "product_schedule",
            "industry",
            "country",
            "hackerspace",
            "instructor_full_name",
        ),
    )
