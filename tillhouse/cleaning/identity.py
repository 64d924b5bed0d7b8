"""Identity resolution: find the customer ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from tillhouse.functions.dates import utc_day
from tillhouse.functions.text import digits_only, is_missing, lower_trimmed
from tillhouse.operators.components import connected_components
from tillhouse.operators.duplicates import deduplicate_by_key
from tillhouse.operators.joins import drop_null_keys, join_lookup
from tillhouse.sources.feeds import CUSTOMERS
from tillhouse.sources.scratch import stage

# Nulls sort first, so a sign-up with an unparseable date counts as the earliest.
SURVIVOR_ORDER = ("_signup_day", "_id")


def with_identity(
    raw_customers: DataFrame, merge_missing_emails: bool = True
) -> DataFrame:
    """Add the match key ``_person`` and the ``SURVIVOR_ORDER`` sort columns.

    The key is the trimmed, lower-cased email. By default blank emails match each other, so all sign-ups
    with a blank email merge into one customer; ``merge_missing_emails=False`` keeps their ids separate.
    """
    customer_id = CUSTOMERS.typed("customer_id")
    match_key = lower_trimmed("email")
    if not merge_missing_emails:
        # The leading space prevents the fallback key from colliding with a trimmed email.
        match_key = when(is_missing("email"), concat(lit(" "), customer_id)).otherwise(
            match_key
        )
    signup_day = utc_day(CUSTOMERS.typed("signup_date"))
    return raw_customers.withColumns(
        {"_person": match_key, "_signup_day": signup_day, "_id": customer_id}
    )


def identity_crosswalk(
    raw_customers: DataFrame, *, merge_missing_emails: bool = True
) -> DataFrame:
    """Map each customer id that has an email to the survivor id for that email."""
    signups_df = with_identity(raw_customers, merge_missing_emails).select(
        "_person", *SURVIVOR_ORDER
    )
    survivors_df = deduplicate_by_key(signups_df, ["_person"], SURVIVOR_ORDER).select(
        "_person", col("_id").alias("survivor_id")
    )
    return join_lookup(signups_df, survivors_df, ["_person"]).select(
        col("_id").alias("customer_id"), "survivor_id"
    )


def identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster customer ids transitively connected by shared emails or phones, using the minimum id as the cluster id.

    Each id is linked only to the minimum id with the same contact, so a placeholder phone shared by
    millions of customers produces just one edge per id.
    """
    signups_df = drop_null_keys(
        raw_customers.select(CUSTOMERS.typed("customer_id"), "email", "phone"),
        ["customer_id"],
    )
    contacts_df = signups_df.unpivot(
        "customer_id",
        [
            when(~is_missing("email"), lower_trimmed("email")).alias("email"),
            digits_only("phone").alias("phone"),
        ],
        "kind",
        "contact",
    ).where(col("contact") != "")
    contact_stats_df = contacts_df.groupBy("kind", "contact").agg(
        F.min("customer_id").alias("other"), count("*").alias("uses")
    )
    shared_contacts_df = contact_stats_df.where(col("uses") > 1)
    edges_df = join_lookup(contacts_df, shared_contacts_df, ["kind", "contact"]).select(
        col("customer_id").alias("node"), "other"
    )

    components_df = stage(
        connected_components(edges_df).withColumnRenamed("node", "customer_id")
    )
    clusters_df = components_df.groupBy("component").agg(
        F.min("customer_id").alias("lowest"), count("*").alias("size")
    )
    cluster_members_df = join_lookup(components_df, clusters_df, ["component"])
    return (
        signups_df.select("customer_id")
        .distinct()
        .join(cluster_members_df, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("lowest", "customer_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
