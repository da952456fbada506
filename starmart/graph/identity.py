"""Entity resolution for instructor records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import find_connected_components
from starmart.plans.checkpoints import materialize
from starmart.warehouse.columns import INSTRUCTOR_CONTACT_COLUMNS, ROW_NO


def resolve_instructors(subscriptions_df: DataFrame) -> DataFrame:
    """Assign a `person_id` to each distinct instructor (name, email) in the parsed subscriptions.

    Records are matched transitively on name or email, ignoring case and surrounding spaces.
    `person_id` is the lowest row number among that person's records.
    """
    contacts_df = materialize(
        subscriptions_df.groupBy(*INSTRUCTOR_CONTACT_COLUMNS)
        .agg(F.min(ROW_NO).alias("member"), F.count("*").alias("subscriptions"))
        .dropna(how="all", subset=INSTRUCTOR_CONTACT_COLUMNS)
    )
    match_keys = F.array(
        *(F.trim(F.lower(column)) for column in INSTRUCTOR_CONTACT_COLUMNS)
    )
    edges_df = (
        contacts_df.select("member", F.posexplode(match_keys).alias("kind", "spelling"))
        .filter("spelling != ''")
        .select("member", F.concat_ws(":", "kind", "spelling"))
    )
    components_df = find_connected_components(contacts_df.select("member"), edges_df)
    return contacts_df.join(components_df, "member").select(
        *INSTRUCTOR_CONTACT_COLUMNS,
        F.col("component_id").alias("person_id"),
        "subscriptions"
    )
