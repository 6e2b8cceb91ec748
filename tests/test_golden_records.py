"""Tests for customer entity resolution and golden records. All customer data is synthetic."""

from collections import Counter

from tests.support import events, query, collect_sorted_rows, table
from tillstar.matching.golden import (
    customer_golden_records,
    build_golden_records,
    resolve_person_ids,
    get_customer_observations,
)
from tillstar.model import CUSTOMER
from tillstar.streaming.expected_sql import UPSERTED_CUSTOMERS

STORED_CUSTOMERS = [
    (
        1,
        "Mira",
        "Halden",
        "family@post.example",
        40,
        "Norland",
        "111",
        "dog",
        "Rex",
        None,
    ),
    (
        2,
        "Tomas",
        "Halden",
        "family@post.example",
        42,
        "Norland",
        "111",
        "dog",
        "Rex",
        None,
    ),
    (
        3,
        "Mira",
        "Halden",
        "none@mail.invalid",
        71,
        "Norland",
        "999",
        "cat",
        "Tom",
        None,
    ),
    (9,),
]
INCOMING_CUSTOMERS = [
    (
        4,
        "Mira",
        "Haldenn",
        "FAMILY@post.example",
        41,
        "Norland",
        "222",
        "dog",
        "Rex",
        "Collie",
    ),
    (5, " Mira", "Halden", "mira@work.example", 41, "Norland", "222", None, None, None),
    (6, "Myra", "Halden", "none@mail.invalid", 41, None, None, "dog", "Rex", None),
    (7, None, None, None, None),
    (None, "Mira", "Halden", "family@post.example"),
]


def test_ids_merge_on_fuzzy_name_and_one_additional_match(spark, as_if_large):
    events_df = events(
        spark,
        *(
            dict(zip((column.field for column in CUSTOMER.columns), row))
            for row in INCOMING_CUSTOMERS
        )
    )
    observations_df = get_customer_observations(
        events_df, table(spark, CUSTOMER.schema, STORED_CUSTOMERS)
    )
    person_ids_df = resolve_person_ids(observations_df)
    assert dict(person_ids_df.collect()) == {
        1: 1,
        4: 1,
        5: 1,
        6: 1,
        2: 2,
        3: 3,
        7: 7,
        9: 9,
    }
    golden_records = collect_sorted_rows(
        build_golden_records(observations_df, person_ids_df)
    )
    assert golden_records[0] == (
        1,
        4,
        "Mira",
        "Halden",
        "mira@work.example",
        41,
        "Norland",
        "222",
        "dog",
        "Rex",
        "Collie",
    )
    assert len(golden_records) == 5


def test_relatives_with_similar_names_are_not_merged(spark):
    household = [
        (
            1,
            "Mark",
            "Halden",
            "family@post.example",
            70,
            "Norland",
            "111",
            "dog",
            "Rex",
            None,
        ),
        (
            2,
            "Mary",
            "Halden",
            "family@post.example",
            35,
            "Sudland",
            "999",
            "cat",
            "Tom",
            None,
        ),
        (
            3,
            "Mara",
            "Halden",
            "family@post.example",
            12,
            "Norland",
            "111",
            "dog",
            "Rex",
            None,
        ),
        (
            4,
            "Mary",
            "Haldne",
            "family@post.example",
            35,
            "Sudland",
            "999",
            None,
            None,
            None,
        ),
    ]
    observations_df = get_customer_observations(
        events(spark), table(spark, CUSTOMER.schema, household)
    )
    assert dict(resolve_person_ids(observations_df).collect()) == {
        1: 1,
        2: 2,
        3: 3,
        4: 2,
    }


def test_each_customer_id_maps_to_exactly_one_person(spark, small_dir):
    result = customer_golden_records(spark, small_dir).collect()
    assert sorted(row.customer_id for row in result) == sorted(
        row[0] for row in query(small_dir, UPSERTED_CUSTOMERS)
    )
    cluster_sizes = Counter(row.person_id for row in result)
    assert all(
        row.customer_ids == cluster_sizes[row.person_id]
        and row.person_id <= row.customer_id
        for row in result
    )
    assert len({row[1:] for row in result}) == len(cluster_sizes) < len(result)
