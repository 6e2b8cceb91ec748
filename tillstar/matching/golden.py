"""Build one golden record per person, merged from all of that person's customer ids.

No single attribute proves identity: a family shares an email address, and neighbours share a postal code.
Two observations are a candidate pair if they have similar names and share a blocking key: email address, age and
postal area, or age and pet. They are linked if their weighted match score reaches the threshold. Conflicting
attributes lower the score, so relatives with similar names are not merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from tillstar.matching.duplicates import normalized_full_name, normalized_email
from tillstar.model import CUSTOMER
from tillstar.operators.cells import clean_fields
from tillstar.operators.components import connected_components
from tillstar.operators.joins import skew_join, join_lookup_tables
from tillstar.operators.similar import find_similar_texts
from tillstar.operators.star import get_accepted_rows
from tillstar.runtime import checkpoint_reliably, written
from tillstar.sources.tables import read_stored, read_table
from tillstar.workspace import Workspace

BLOCKING_KEYS = [
    ["customer_email"],
    ["customer_age", "customer_email"],
    ["customer_age", "customer_country", "customer_postal_code"],
    ["customer_age", "customer_pet_type", "customer_pet_name"],
]
# Match score weights for a pair of observations `a` and `b`. Comparisons with null contribute nothing.
MATCH_WEIGHTS = {
    "a.text = b.text": 2,
    "a.text != b.text": 1,
    "a.customer_email = b.customer_email": 4,
    "abs(bigint(a.customer_age) - b.customer_age) <= 3": 1,
    "abs(bigint(a.customer_age) - b.customer_age) > 3": -6,
    "a.customer_country = b.customer_country AND a.customer_postal_code = b.customer_postal_code": 2,
    "a.customer_country != b.customer_country": -1,
    "a.customer_pet_type = b.customer_pet_type AND a.customer_pet_name = b.customer_pet_name": 2,
    "a.customer_pet_name != b.customer_pet_name": -1,
}
MIN_MATCH_SCORE = 4
# Attributes in a group are taken from the same observation so that they stay consistent.
SURVIVORSHIP_GROUPS = [
    ["customer_email"],
    ["customer_age"],
    ["customer_country", "customer_postal_code"],
    ["customer_pet_type", "customer_pet_name", "customer_pet_breed"],
]
_NAME_COLUMNS = ["customer_first_name", "customer_last_name"]


def get_customer_observations(
    events: DataFrame, stored_customers: DataFrame
) -> DataFrame:
    """Return each distinct version of a customer record, cleaned, with its latest `seq` (null if only stored)."""
    records = get_accepted_rows(events, CUSTOMER).unionByName(
        stored_customers, allowMissingColumns=True
    )
    observations = records.groupBy(*CUSTOMER.names).agg(F.max("seq").alias("seq"))
    return clean_fields(
        observations, [column.name for column in CUSTOMER.limited]
    ).withColumn("customer_email", normalized_email())


def resolve_person_ids(observations: DataFrame) -> DataFrame:
    """Map each `customer_id` to a `person_id`, the minimum id in its connected component of matches.

    Observations with the same blocking key and name are compared with one representative instead of pairwise.
    """
    block_hashes = [
        when(
            _count_non_null(key_cols) == len(key_cols),
            xxhash64(lit(key_cols[-1]), *key_cols),
        )
        for key_cols in BLOCKING_KEYS
    ]
    with_full_name = observations.withColumn("text", normalized_full_name())
    observation_struct = struct(*CUSTOMER.names, "text").alias("a")
    candidates = with_full_name.select(
        explode(array(*block_hashes)).alias("block"), "text", observation_struct
    ).dropna()
    representatives = checkpoint_reliably(
        candidates.groupBy("block", "text").agg(F.min("a").alias("b"))
    )
    exact_name_pairs = skew_join(candidates, representatives, ["block", "text"]).select(
        "a", "b"
    )
    fuzzy_name_pairs = (
        find_similar_texts(representatives)
        .join(representatives.toDF("block", "text_a", "a"), ["block", "text_a"])
        .join(representatives.toDF("block", "text_b", "b"), ["block", "text_b"])
    )
    score_expr = " + ".join(
        f"if({condition}, {weight}, 0)" for condition, weight in MATCH_WEIGHTS.items()
    )
    matches = exact_name_pairs.union(fuzzy_name_pairs.select("a", "b")).filter(
        f"{score_expr} >= {MIN_MATCH_SCORE}"
    )
    nodes = observations.selectExpr("customer_id AS node").distinct()
    return connected_components(
        nodes, matches.selectExpr("a.customer_id a", "b.customer_id b")
    ).toDF("customer_id", "person_id")


def build_golden_records(observations: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Build one record per person from the most complete values in each attribute group.

    Among equally complete names, the spelling used by the most ids wins. Other ties go to the latest observation.
    """
    records = join_lookup_tables(observations, {"customer_id": person_ids})
    name_aggs = [count_distinct("customer_id").alias("ids"), F.max("seq").alias("seq")]
    name_variants = records.groupBy("person_id", *_NAME_COLUMNS).agg(*name_aggs)
    best_names = name_variants.groupBy("person_id").agg(
        _most_complete_values(_NAME_COLUMNS, "ids", "seq").alias("name")
    )
    best_attributes = records.groupBy("person_id").agg(
        *(
            _most_complete_values(group, "seq").alias(group[0])
            for group in SURVIVORSHIP_GROUPS
        )
    )
    id_counts = person_ids.groupBy("person_id").agg(count("*").alias("customer_ids"))
    merged = id_counts.join(best_names, "person_id").join(best_attributes, "person_id")
    return merged.select(
        "person_id",
        "customer_ids",
        *(f"name.{column}" for column in _NAME_COLUMNS),
        *(f"{group[0]}.{column}" for group in SURVIVORSHIP_GROUPS for column in group),
    )


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer-to-person mapping and the golden records; return each customer id with its golden record."""
    workspace = Workspace(spark, "golden-records")
    observations = checkpoint_reliably(
        get_customer_observations(
            read_table(spark, data_dir, "sale_events"),
            read_stored(spark, data_dir, CUSTOMER),
        )
    )
    person_ids = written(resolve_person_ids(observations), workspace.path("person_ids"))
    return join_lookup_tables(
        person_ids,
        {
            "person_id": written(
                build_golden_records(observations, person_ids),
                workspace.path("persons"),
            )
        },
    )


def _count_non_null(columns: list[str]) -> Column:
    return expr(" + ".join(f"int({column} IS NOT NULL)" for column in columns))


def _most_complete_values(columns: list[str], *tie_breakers: str) -> Column:
    return F.max(
        struct(_count_non_null(columns).alias("filled"), *tie_breakers, *columns)
    )
