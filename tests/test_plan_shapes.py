"""Tests for the physical plan properties that large loads depend on."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.support import get_executed_plan
from tillstar.audits.facts import store_audit_sample
from tillstar.model import SELLER
from tillstar.operators.cells import get_valid_rows
from tillstar.operators.messages import decode
from tillstar.operators.ordered import with_running_totals
from tillstar.operators.star import refused_rows
from tillstar.plans.ingest import csv_union_by_name
from tillstar.plans.star_load import preview_facts, preview_sellers
from tillstar.reports.sales import product_revenue_classes, top_products_by_category
from tillstar.sources.tables import read_table


def test_dimension_prunes_columns_and_aggregates_before_single_shuffle(
    spark, small_dir
):
    plan = get_executed_plan(preview_sellers(spark, small_dir))
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan).group(1)
    )
    assert set(scanned_columns) == {"seq", *(column.field for column in SELLER.columns)}
    assert "PushedFilters: [IsNotNull(sale_seller_id)" in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max"
    )


def test_facts_are_not_shuffled(spark, small_dir):
    assert "Exchange" not in get_executed_plan(preview_facts(spark, small_dir))


def test_csv_parsing_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = get_executed_plan(csv_union_by_name(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow", plan
    )


def test_refused_rows_scans_input_once(spark, small_dir):
    assert (
        get_executed_plan(
            refused_rows(read_table(spark, small_dir, "sale_events"))
        ).count("FileScan")
        == 1
    )


def test_filters_do_not_duplicate_parse_expressions(spark, small_dir):
    assert (
        get_executed_plan(decode(read_table(spark, small_dir, "topic_messages"))).count(
            "from_json"
        )
        == 1
    )
    filters = re.findall(
        r"Filter .*",
        get_executed_plan(get_valid_rows(read_table(spark, small_dir, "raw_rows"))),
    )
    assert filters and not any("RLIKE" in line for line in filters)


@pytest.mark.parametrize("job", [top_products_by_category, store_audit_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(job(spark, small_dir))
    )


def test_sliced_window_plan_size_is_logarithmic_in_slice_count(spark, as_if_large):
    plan = get_executed_plan(
        with_running_totals(spark.range(10_000), [], ["id"], {"place": lit(1)})
    )
    assert 0 < plan.count("CASE WHEN") < 100


def test_global_ranking_avoids_single_partition(spark, small_dir, as_if_large):
    assert "SinglePartition" not in get_executed_plan(
        product_revenue_classes(spark, small_dir)
    )
