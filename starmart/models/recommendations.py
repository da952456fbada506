"""Item-based module recommendations (Deshpande and Karypis, 2004)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.attendance.records import CHECK_IN_COLUMNS, select_non_null, with_modules
from starmart.functions.dates import timestamp_literal
from starmart.operators.itemsets import build_baskets, find_frequent_itemsets
from starmart.operators.joins import lookup
from starmart.operators.ordering import add_row_numbers
from starmart.operators.projection import union_all
from starmart.plans.checkpoints import materialize
from starmart.plans.partitions import (
    hint_hash_join,
    estimate_task_count,
    estimate_tasks_for_tables,
)

# Added to a module's student count to shrink scores with low support.
_SHRINKAGE = 10
_MAX_BROADCAST_CANDIDATES = 1_000_000


def recommend_modules(
    sessions_df: DataFrame, attendance_df: DataFrame, cutoff: str, top_k: int = 5
) -> DataFrame:
    """Recommend the `top_k` modules each student hasn't taken, based on check-ins before `cutoff`.

    A candidate's score sums, over the student's modules, the fraction of each module's students who
    also took the candidate. Remaining positions fall back to the most popular modules. Identical
    histories are deduplicated before scoring.
    """
    check_ins_df = select_non_null(attendance_df, *CHECK_IN_COLUMNS).filter(
        F.col("checked_in_at") < timestamp_literal(cutoff)
    )
    interactions_df = select_non_null(
        with_modules(check_ins_df, sessions_df), "student_id", "module_name"
    )
    baskets_df = materialize(
        build_baskets(
            interactions_df.repartition(
                estimate_tasks_for_tables(attendance_df), "student_id"
            )
        )
    )
    histories_df = materialize(
        baskets_df.groupBy("basket").agg(
            F.min("holder").alias("history"), F.count("*").alias("holders")
        )
    )

    singletons_df, pairs_df = find_frequent_itemsets(histories_df, max_size=2)
    modules_df = add_row_numbers(
        singletons_df.selectExpr(
            "items[0] AS module_name", "holders", "-holders AS most_first"
        ),
        ["most_first", "module_name"],
        "popularity",
    )
    similarities_df = materialize(
        pairs_df.selectExpr(
            "stack(2, items[0], items[1], items[1], items[0]) AS (known, module_name)",
            "holders AS both",
        )
        .join(modules_df.selectExpr("module_name AS known", "holders"), "known")
        .selectExpr("known", "module_name", f"both / (holders + {_SHRINKAGE}) AS score")
    )

    # A history joins to the similar modules of each module it contains, and to one module per top popularity rank.
    candidate_pool_df = union_all(
        [similarities_df, modules_df.select("module_name", "popularity")]
    )
    similarity_keys = (
        "transform(basket, name -> (name AS known, bigint(NULL) AS popularity))"
    )
    popularity_keys = f"transform(sequence(1L, size(basket) + {top_k}), place -> (string(NULL) AS known, place AS popularity))"

    # The candidate join fans out. If the pool can be broadcast, each history is scored and ranked in one task.
    history_count = histories_df.count()
    fanout_df = similarities_df.groupBy("known").count()
    module_counts_df = (
        histories_df.selectExpr("explode(basket) AS known")
        .groupBy("known")
        .agg(F.count("*").alias("histories"))
    )
    (candidate_count,) = (
        module_counts_df.join(fanout_df, "known")
        .selectExpr("zeroifnull(sum(histories * count))")
        .first()
    )
    num_partitions = estimate_task_count(
        sessions_df.sparkSession,
        min(
            candidate_count + history_count * top_k, history_count * modules_df.count()
        ),
    )
    histories_df = histories_df.repartition(num_partitions, "history")
    join_keys_df = histories_df.selectExpr(
        "history", "basket", f"inline(concat({similarity_keys}, {popularity_keys}))"
    )
    if candidate_pool_df.count() <= _MAX_BROADCAST_CANDIDATES:
        candidates_df = lookup(
            join_keys_df,
            F.broadcast(candidate_pool_df),
            ["known", "popularity"],
            "inner",
        )
    else:
        candidates_df = lookup(
            join_keys_df, candidate_pool_df, ["known", "popularity"], "inner"
        ).repartition(num_partitions, "history")
    rank_window = Window.partitionBy("history").orderBy(
        F.desc("score"), F.asc_nulls_last("popularity"), "module_name"
    )
    ranked_df = (
        candidates_df.filter("NOT array_contains(basket, module_name)")
        .groupBy("history", "module_name")
        .agg(
            F.round(F.sum("score"), 9).alias("score"),
            F.min("popularity").alias("popularity"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_k)
        .groupBy("history")
        .agg(F.collect_list(F.struct("position", "module_name")).alias("best"))
    )
    recommendations_df = hint_hash_join(
        materialize(ranked_df.join(histories_df, "history").select("basket", "best")),
        history_count,
    )
    return lookup(baskets_df, recommendations_df, ["basket"], "inner").selectExpr(
        "holder AS student_id", "inline(best)"
    )
