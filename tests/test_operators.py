"""Tests for relational operators, checked against pure-Python references.

Skewed inputs have one hot key that holds a third of the rows.
"""

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators import cleaning, ordering
from starmart.operators.constraints import MissingColumnsError, require_columns
from starmart.operators.intervals import count_distinct_in_ranges, merge_intervals
from starmart.operators.joins import (
    find_new_rows,
    lookup_surrogate_key,
    filter_by_foreign_keys,
)
from starmart.operators.sampling import stratified_sample
from starmart.operators.statistics import fill_statistics
from tests.support import to_multiset, get_executed_plan


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_gapless_regardless_of_partitioning(
    spark, many_partitions, partitions
):
    pairs = [(0 if i % 3 == 0 else i**5, i) for i in range(900)]
    df = spark.createDataFrame(pairs, "a BIGINT, b INT").repartition(partitions)
    numbered_df = ordering.add_row_numbers(df, ["a", "b"], "n", first=2**40)
    assert to_multiset(numbered_df) == Counter(
        (n, *pair) for n, pair in enumerate(sorted(pairs), start=2**40)
    )


def test_running_aggregates_span_partitions_and_reset_per_group(spark, many_partitions):
    records = [
        (["hot", None, f"key {i % 40}"][i % 3], i, None if i % 5 == 0 else i % 11)
        for i in range(600)
    ]
    result_df = ordering.add_running_aggregates(
        spark.createDataFrame(records, "key STRING, at INT, amount INT"),
        ["key"],
        ["at"],
        total=ordering.sum_before(F.col("amount")),
        next_at=ordering.min_after(F.col("at")),
        earlier=ordering.previous_row("amount"),
    )

    def compute_expected(key, event_time):
        preceding = [amount for k, t, amount in records if k == key and t < event_time]
        following = [t for k, t, _ in records if k == key and t > event_time]
        return (
            event_time,
            sum(filter(None, preceding)),
            min(following, default=None),
            preceding[-1] if preceding else None,
        )

    actual = to_multiset(result_df.select("at", "total", "next_at", "earlier.amount"))
    assert actual == Counter(
        compute_expected(key, event_time) for key, event_time, _ in records
    )
    rows_with_partition = result_df.select(
        "*", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in rows_with_partition if row.key == "hot"}) > 1


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.integers(-3, 3).map(float) | st.floats(-1e12, 1e12), min_size=1
    )
)
def test_medians_are_exact(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "x DOUBLE")
    non_null = [value for value in values if value is not None]
    assert fill_statistics(df, medians=["x"]).first().x == (
        statistics.median(non_null) if non_null else None
    )


def test_median_keeps_subsecond_precision_and_mode_breaks_ties_by_lowest_value(spark):
    df = spark.createDataFrame(
        [
            (datetime(1950, 1, 1, 0, 0, 1), "b", None),
            (datetime(1950, 1, 1), "B", None),
            (None, None, None),
        ],
        "at TIMESTAMP_NTZ, kind STRING, blank STRING",
    )
    actual = fill_statistics(df, medians=["at"], modes=["kind", "blank"]).first()
    assert actual == (datetime(1950, 1, 1, 0, 0, 0, 500_000), "B", None)


def test_infers_type_only_when_all_values_parse(spark):
    df = spark.createDataFrame(
        [
            ("1", "1", "True", "1"),
            ("NA", "2.5", "0", "two"),
            (" 3", None, "n/a", "NULL"),
        ],
        list("abcd"),
    )
    inferred_df = cleaning.infer_types(df)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert inferred_df.collect() == [
        (1, 1.0, True, "1"),
        (None, 2.5, False, "two"),
        (3, None, None, None),
    ]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        require_columns(spark.range(1), ["Student", "id", "ID"])
    assert exc_info.value.missing == ["Student", "ID"]


def test_key_lookup_is_null_safe_and_fans_out_unlike_foreign_key_filter(spark):
    df = spark.createDataFrame([(0,), (8,), (None,)], "name BIGINT")
    lookup_df = spark.createDataFrame(
        [(0, 1), (0, 2), (None, 3)], "name BIGINT, id INT"
    )
    keyed_df = lookup_surrogate_key(df, lookup_df, ["name"], "id")
    assert to_multiset(keyed_df) == Counter([(0, 1), (0, 2), (8, None), (None, 3)])
    assert filter_by_foreign_keys(df, name=lookup_df).collect() == [(0,)]
    assert find_new_rows(df, lookup_df).collect() == [(8,)]


def test_uses_skew_join_when_lookup_table_cannot_be_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    result_df = (
        filter_by_foreign_keys(skewed_df, key=spark.range(50_000).toDF("key"))
        .groupBy("key")
        .agg(F.max("text"))
    )
    assert "skew=true" in get_executed_plan(result_df)


def test_merges_intervals_within_gap_including_nested_intervals(spark):
    intervals = [
        (None, day(a), day(b), 1)
        for a, b in [(0, 20), (2, 3), (22, 22), (22, 23), (26, 27)]
    ]
    df = spark.createDataFrame(intervals, "k INT, a DATE, b DATE, n INT")
    merged_df = merge_intervals(df, ["k"], "a", "b", gap_days=2, sums=["n"])
    assert to_multiset(merged_df) == Counter(
        [(None, day(0), day(23), 4), (None, day(26), day(27), 1)]
    )


def test_range_count_deduplicates_repeated_items(spark):
    rng = random.Random(0)
    events = [
        (rng.randrange(3), rng.randrange(25), day(rng.randrange(200)))
        for _ in range(400)
    ]
    ranges = [
        (rng.randrange(4), day(rng.randrange(200)), day(rng.randrange(200)))
        for _ in range(60)
    ] * 2
    counts_df = count_distinct_in_ranges(
        spark.createDataFrame(ranges, "key INT, first_day DATE, last_day DATE"),
        spark.createDataFrame(events, "key INT, item INT, day DATE"),
        "key",
        "item",
        "items",
    )
    assert to_multiset(counts_df) == Counter(
        (
            key,
            start,
            end,
            len(
                {
                    item
                    for k, item, event_date in events
                    if k == key and start <= event_date <= end
                }
            ),
        )
        for key, start, end in ranges
    )


@pytest.mark.parametrize(
    "most_events, spread", [(400, False), (10**9, True), (None, True)]
)
def test_range_count_salts_keys_unless_event_count_is_known_to_be_small(
    spark, most_events, spread
):
    rng = random.Random(0)
    keys = [(1, 1), (1, 2), (2, 1), (1, None)]
    events = [
        (*rng.choice(keys), rng.randrange(25), day(rng.randrange(200)))
        for _ in range(400)
    ]
    ranges = [
        (*rng.choice(keys), day(rng.randrange(200)), day(rng.randrange(200)))
        for _ in range(60)
    ]
    counts_df = count_distinct_in_ranges(
        spark.createDataFrame(ranges, "a INT, b INT, first_day DATE, last_day DATE"),
        spark.createDataFrame(events, "a INT, b INT, item INT, day DATE"),
        ["a", "b"],
        "item",
        "items",
        most_events=most_events,
    )
    assert ("lane" in get_executed_plan(counts_df)) == spread
    assert to_multiset(counts_df) == Counter(
        (
            a,
            b,
            start,
            end,
            len(
                {
                    item
                    for *key, item, event_date in events
                    if b and key == [a, b] and start <= event_date <= end
                }
            ),
        )
        for a, b, start, end in ranges
    )


def test_stratified_sample_is_exact_deterministic_and_order_independent(spark):
    stratum_sizes = {"lone": 1, None: 21, "even": 40, "hot": 300_000}
    df = spark.range(sum(stratum_sizes.values())).selectExpr(
        "id",
        "CASE WHEN id < 1 THEN 'lone' WHEN id < 22 THEN NULL WHEN id < 62 THEN 'even' ELSE 'hot' END AS s",
    )
    sample = to_multiset(stratified_sample(df, "s", "id", one_in=20))
    assert Counter((stratum, weight) for _, stratum, weight in sample) == {
        ("lone", 1.0): 1,
        (None, 10.5): 2,
        ("even", 20.0): 2,
        ("hot", 20.0): 15_000,
    }
    assert statistics.mean(row[0] for row in sample) == pytest.approx(150_000, rel=0.02)
    assert sample == to_multiset(
        stratified_sample(df.repartition(3), "s", "id", one_in=20)
    )


def test_infers_doubles_from_scientific_and_shorthand_notation(spark):
    df = spark.createDataFrame(
        [("1.0E-4",), (".5",), ("5.",), ("-2e3",)], "value STRING"
    )
    assert cleaning.infer_types(df).collect() == [(1e-4,), (0.5,), (5.0,), (-2000.0,)]
