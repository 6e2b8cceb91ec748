"""Detect duplicate customers by shared email address or fuzzy name match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, struct, when

from tillstar.functions.text import ascii_lower
from tillstar.model import CUSTOMER
from tillstar.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tillstar.operators.joins import skew_join, join_lookup_tables
from tillstar.operators.similar import find_similar_texts
from tillstar.runtime import checkpoint_reliably
from tillstar.sources.tables import read_stored, read_table


def normalized_email() -> Column:
    """Return the ASCII-lowercased email, or null if it is empty or a placeholder ending in `.invalid`."""
    email = ascii_lower("customer_email")
    return when((email != "") & ~email.endswith(".invalid"), email)


def normalized_full_name() -> Column:
    """Return the ASCII-lowercased full name, or null if the first or last name is null."""
    return ascii_lower(concat("customer_first_name", lit(" "), "customer_last_name"))


def build_identity_groups(events: DataFrame) -> DataFrame:
    """Return each customer id with the minimum id and size of its connected component, linked by shared emails."""
    customer_emails = (
        events.filter("sale_customer_id IS NOT NULL")
        .select("sale_customer_id", "customer_email")
        .distinct()
    )
    node_emails = checkpoint_reliably(
        customer_emails.select(
            col("sale_customer_id").alias("node"), normalized_email().alias("value")
        )
    )
    components = connected_components(
        node_emails.select("node").distinct(),
        build_edges_by_shared_value(node_emails.dropna()),
    )
    members = checkpoint_reliably(components.toDF("customer_id", "group_id"))
    return join_lookup_tables(
        members,
        {"group_id": members.groupBy("group_id").agg(count("*").alias("group_size"))},
    )


def find_near_duplicates(customers: DataFrame) -> DataFrame:
    """Return all customer pairs with the same country and postal code whose names are within edit distance 2.

    Identical names are matched once, then joined back to their customers to build the result.
    """
    blocking_cols = ["customer_country", "customer_postal_code"]
    complete_customers = customers.dropna(
        subset=["customer_first_name", "customer_last_name", *blocking_cols]
    )
    customer_names = complete_customers.select(
        "customer_id",
        struct(*blocking_cols).alias("block"),
        normalized_full_name().alias("text"),
    )
    duplicate_names = (
        customer_names.groupBy("block", "text").count().filter("count > 1")
    )
    name_pairs = checkpoint_reliably(
        find_similar_texts(customer_names).union(
            duplicate_names.selectExpr("block", "text", "text", "0")
        )
    )
    left_matches = skew_join(
        customer_names.toDF("id_a", "block", "text_a"), name_pairs, ["block", "text_a"]
    )
    customer_pairs = skew_join(
        left_matches,
        customer_names.toDF("id_b", "block", "text_b"),
        ["block", "text_b"],
        many_to_many=True,
    )
    return customer_pairs.filter("edits > 0 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS customer_a", "greatest(id_a, id_b) AS customer_b", "edits"
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer ids in the sale events that are linked through shared email addresses."""
    return build_identity_groups(read_table(spark, data_dir, "sale_events"))


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored customers with the same country and postal code and similar names."""
    return find_near_duplicates(read_stored(spark, data_dir, CUSTOMER))
