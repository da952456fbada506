"""The update feed. Each update holds the full new state of one (student, group) subscription."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import fields
from starmart.operators.cleaning import is_unparseable
from starmart.operators.ordering import latest
from starmart.operators.projection import drop_null_keys
from starmart.plans.checkpoints import materialize, scratch_scope
from starmart.sources.datasets import store
from starmart.warehouse.columns import (
    COLUMNS,
    EXPERIENCE,
    MEASURES,
    PARSERS,
    ROW_NO,
    SUBSCRIPTION_KEY,
    TEXT_SCHEMA,
    parse_extract,
)

UPDATES_SCHEMA = (
    "update_id BIGINT, changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, cancelled BOOLEAN, "
    + TEXT_SCHEMA
)
ACCEPTED_TABLE = "accepted_updates"
QUARANTINE_TABLE = "quarantined_updates"

# Updates are ordered by event time, with the ID as a tiebreaker. Arrival time is ignored.
RECENCY_COLUMNS = ("changed_at", "update_id")


def _validation_rules() -> list[tuple[str, str, Column]]:
    """Return the validation rules as (column, error type, failure condition) tuples."""
    return [
        *((name, "missing", fields.text(name).isNull()) for name in SUBSCRIPTION_KEY),
        *(
            (name, "unreadable", is_unparseable(name, PARSERS[name]))
            for name in (EXPERIENCE, *MEASURES)
        ),
    ]


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that pass validation, parsed but not imputed or deduplicated."""
    is_invalid = reduce(or_, (condition for _, _, condition in _validation_rules()))
    return parse_extract(updates.filter(~is_invalid)).withColumn(
        "cancelled", F.expr("cancelled IS TRUE")
    )


def extract_states(raw: DataFrame) -> DataFrame:
    """Return each subscription's last row in the extract, parsed but not imputed."""
    return latest(
        drop_null_keys(parse_extract(raw), SUBSCRIPTION_KEY), SUBSCRIPTION_KEY, [ROW_NO]
    )


def quarantine(updates: DataFrame, folder: str) -> DataFrame:
    """Deduplicate updates, write them to the accepted or quarantine table, and return the validation errors."""
    errors = (
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(error_type).alias("problem"),
                F.col(name).alias("raw_value"),
            ),
        )
        for name, error_type, condition in _validation_rules()
    )
    with scratch_scope(updates.sparkSession):
        checked = materialize(
            updates.distinct().withColumn("faults", F.array_compact(F.array(*errors)))
        )
        store(checked.filter("size(faults) = 0").drop("faults"), folder, ACCEPTED_TABLE)
        quarantined = store(
            checked.filter("size(faults) > 0"), folder, QUARANTINE_TABLE
        )
    return quarantined.select("update_id", F.inline("faults"))


def change_report(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the subscriptions that the updates add, remove or change, with the changed columns.

    Values are compared after parsing, so "3" equals "3.0" and date formatting is ignored.
    """
    value_columns = sorted(set(COLUMNS) - set(SUBSCRIPTION_KEY))
    baseline = extract_states(raw).select(
        *SUBSCRIPTION_KEY, F.struct(*value_columns).alias("old")
    )
    latest_updates = latest(
        get_valid_updates(updates), SUBSCRIPTION_KEY, RECENCY_COLUMNS
    )

    diff_exprs = ", ".join(
        f"IF({name} <=> old.{name}, NULL, '{name}')" for name in value_columns
    )
    changed_columns_expr = (
        f"IF(cancelled OR old IS NULL, array(), array_compact(array({diff_exprs})))"
    )
    change_kind_expr = """
        CASE WHEN old IS NULL AND NOT cancelled THEN 'added'
             WHEN old IS NOT NULL AND cancelled THEN 'removed'
             WHEN size(changed_columns) > 0 THEN 'changed' END"""
    return (
        latest_updates.join(baseline, list(SUBSCRIPTION_KEY), "left")
        .withColumn("changed_columns", F.expr(changed_columns_expr))
        .select(
            *SUBSCRIPTION_KEY,
            "update_id",
            F.expr(change_kind_expr).alias("change_kind"),
            "changed_columns",
        )
        .filter("change_kind IS NOT NULL")
    )
