"""Data quality audits of the subscription extract. None of them fails on invalid values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import fields
from starmart.functions.dates import day_of
from starmart.operators.joins import lookup
from starmart.operators.projection import drop_null_keys, unpivot, union_all
from starmart.warehouse.cleaning import impute_missing_values
from starmart.warehouse.columns import (
    COLUMNS,
    DIPLOMA_DATE,
    END,
    HAS_DIPLOMA,
    INSTRUCTOR_COLUMNS,
    INSTRUCTOR_CONTACT_COLUMNS,
    OFFERING_COLUMNS,
    PROFILE_COLUMNS,
    PROGRESS,
    PARSERS,
    ROW_NO,
    START,
    SUBSCRIPTION_KEY,
    parse_for_reporting,
    parse_extract,
)


def profile_extract(raw: DataFrame) -> DataFrame:
    """Profile each column: missing, unparseable and valid row counts, distinct values and max length.

    Values are counted first, so each distinct value is parsed only once.
    """
    unpivoted = unpivot(
        raw, {name: F.col(name) for name in COLUMNS}, "column_name", "value"
    )
    column_names_df = raw.sparkSession.tvf.explode(F.lit(list(COLUMNS))).toDF(
        "column_name"
    )
    value_counts = union_all(
        [unpivoted.groupBy("column_name", "value").count(), column_names_df]
    )

    is_parseable = F.coalesce(
        *(
            F.when(F.col("column_name") == name, parser("value").isNotNull())
            for name, parser in PARSERS.items()
        ),
        F.lit(True),
    )
    return (
        value_counts.withColumns({"value": fields.text("value"), "fits": is_parseable})
        .groupBy("column_name")
        .agg(
            F.expr(
                "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS missing_rows"
            ),
            F.expr(
                "sum(IF(value IS NOT NULL AND NOT fits, count, 0)) AS unreadable_rows"
            ),
            F.expr("sum(IF(value IS NOT NULL AND fits, count, 0)) AS good_rows"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def find_inconsistent_subscriptions(raw: DataFrame) -> DataFrame:
    """Validate dates, progress and the diploma flag. Return one row per extract row and violated rule."""
    start = day_of(START)
    end = day_of(END)
    diploma_date = day_of(DIPLOMA_DATE)
    has_diploma = F.col(HAS_DIPLOMA) == 1
    rules = {
        "end_before_start": end < start,
        "diploma_before_start": diploma_date < start,
        "progress_out_of_range": ~F.col(PROGRESS).between(0, 1),
        "diploma_without_date": has_diploma & diploma_date.isNull(),
        "date_without_diploma": ~has_diploma & diploma_date.isNotNull(),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        parse_for_reporting(raw)
        .select(ROW_NO, F.explode(violations).alias("rule_name"))
        .dropna()
    )


def find_duplicate_subscriptions(raw: DataFrame) -> DataFrame:
    """Find subscription keys that occur in multiple rows. `versions` above 1 means the rows conflict."""
    normalized = raw.withColumns({name: fields.text(name) for name in COLUMNS})
    return (
        drop_null_keys(normalized, SUBSCRIPTION_KEY)
        .groupBy(*COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min(ROW_NO).alias("low"),
            F.max(ROW_NO).alias("high"),
        )
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("low").alias("first_row_no"),
            F.max("high").alias("last_row_no"),
        )
        .filter("row_count > 1")
    )


def audit_lookup_fanout(raw: DataFrame) -> DataFrame:
    """Find lookup keys that match multiple dimension rows and so fan out the facts.

    Only dimension row counts matter here, so no surrogate keys are assigned.
    """
    imputed = impute_missing_values(parse_extract(raw), PROFILE_COLUMNS)

    def count_by_member(columns: tuple[str, ...]) -> DataFrame:
        return imputed.groupBy(*columns).agg(F.count("*").alias("extract_rows"))

    def count_by_key(
        dimension: DataFrame, key: tuple[str, ...], weight: str = "1"
    ) -> DataFrame:
        return dimension.groupBy(*key).agg(
            F.expr(f"sum({weight}) AS dimension_rows"),
            F.sum("extract_rows").alias("extract_rows"),
        )

    instructors = count_by_key(
        count_by_member(INSTRUCTOR_COLUMNS), INSTRUCTOR_CONTACT_COLUMNS
    )
    offerings_with_instructors = lookup(
        count_by_member((*OFFERING_COLUMNS, *INSTRUCTOR_CONTACT_COLUMNS)),
        instructors.drop("extract_rows"),
        INSTRUCTOR_CONTACT_COLUMNS,
    )
    lookups = {
        "instructor": instructors,
        "offering": count_by_key(
            offerings_with_instructors, ("group_name",), weight="dimension_rows"
        ),
        "student": count_by_key(count_by_member(PROFILE_COLUMNS), ("student",)),
    }
    key_aliases = {
        "instructor_email": "key_email",
        **dict.fromkeys(("instructor_full_name", "group_name", "student"), "key_name"),
    }
    return union_all(
        key_counts.withColumnsRenamed(key_aliases).select(
            F.lit(name).alias("lookup"), "*"
        )
        for name, key_counts in lookups.items()
    ).filter("dimension_rows > 1")
