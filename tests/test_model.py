"""Tests for length limits and result types. Expected values are hardcoded so they cannot inherit a model bug."""

import pytest

from tillstar.model import STAR_TABLES
from tillstar.plans import ingest, staging, star_load
from tillstar.reports import baskets, estimates

# Maximum length of each string column, in code points.
LENGTH_LIMITS = {
    "customer_first_name": 100,
    "customer_last_name": 100,
    "customer_email": 150,
    "customer_country": 100,
    "customer_postal_code": 20,
    "customer_pet_type": 50,
    "customer_pet_name": 100,
    "customer_pet_breed": 100,
    "seller_first_name": 100,
    "seller_last_name": 100,
    "seller_email": 150,
    "seller_country": 100,
    "seller_postal_code": 20,
    "product_name": 200,
    "product_category": 100,
    "product_brand": 100,
    "product_color": 50,
    "product_size": 20,
    "product_material": 100,
    "pet_category": 50,
    "store_name": 200,
    "store_location": 200,
    "store_city": 100,
    "store_state": 100,
    "store_country": 100,
    "store_phone": 50,
    "store_email": 150,
    "supplier_name": 200,
    "supplier_contact": 200,
    "supplier_email": 150,
    "supplier_phone": 50,
    "supplier_address": 200,
    "supplier_city": 100,
    "supplier_country": 100,
}
# Expected types of all non-string result columns.
NUMERIC_SCHEMA = (
    "id bigint, customer_age int, product_price decimal(10,2), product_quantity int, sale_customer_id bigint, "
    "sale_seller_id bigint, sale_product_id bigint, sale_quantity int, sale_total_price decimal(12,2), "
    "product_weight decimal(10,2), product_rating decimal(3,1), product_reviews int"
)
TYPES = {
    star_load.star_table_scan: (
        "customer_id bigint, customer_age int, seller_id bigint, product_id bigint, product_price decimal(10,2), "
        "product_weight decimal(10,2), product_rating decimal(3,1), product_reviews int, sale_date date, "
        "quantity int, total_price decimal(12,2)"
    ),
    star_load.fact_sales_load: (
        "sale_date date, customer_id bigint, product_id bigint, seller_id bigint, quantity int, "
        "total_price decimal(12,2)"
    ),
    star_load.star_load_report: "row_count bigint",
    staging.json_decode: f"seq bigint, {NUMERIC_SCHEMA}",
    ingest.csv_union_by_name: "record_no bigint",
    baskets.product_pair_affinity: "product_a bigint, product_b bigint, baskets bigint, lift double",
    baskets.frequent_product_sets: "set_size int, baskets bigint",
    estimates.approx_hot_keys: "place int, approx_events bigint",
}


def test_string_columns_have_expected_length_limits():
    string_columns = [
        column
        for table in STAR_TABLES
        for column in table.columns
        if column.type == "string"
    ]
    assert {column.name: column.limit for column in string_columns} == LENGTH_LIMITS


@pytest.mark.parametrize("job", TYPES, ids=lambda job: job.__name__)
def test_results_have_expected_types_on_empty_input(spark, empty_dir, job):
    assert (
        ", ".join(
            f"{name} {dtype}"
            for name, dtype in job(spark, empty_dir).dtypes
            if dtype != "string"
        )
        == TYPES[job]
    )
