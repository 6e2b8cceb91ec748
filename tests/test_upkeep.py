"""Tests for table maintenance: partition rewrites, compaction, surrogate keys, file validation and backfills."""

from datetime import date

from tests.support import (
    assert_matches,
    events,
    facts,
    messages,
    collect_sorted_rows,
    write_files,
)
from tillstar.model import FACT, STORE
from tillstar.operators.star import build_dimension_rows
from tillstar.plans import expected_sql
from tillstar.plans.csv_load import backfill, load_valid_files
from tillstar.plans.extensions import SurrogateKeySales, fact_with_store_supplier
from tillstar.plans.loading import load_messages
from tillstar.plans.upkeep import MonthlyFacts, compact_events
from tillstar.sinks.loads import Load
from tillstar.sources.drop_folder import DropFolder
from tillstar.sources.tables import read_table


def test_only_month_partitions_with_new_facts_are_rewritten(spark, work):
    table = MonthlyFacts(spark, work.path("facts"))
    table.add(
        facts(spark, [(date(2024, 1, 5),), (date(2024, 2, 5),), (None,)]), Load("first")
    )
    folders_before = table.folders()
    for _ in range(2):
        table.add(
            facts(spark, [(date(2024, 2, 29),), (date(2024, 3, 1),)]), Load("late")
        )
    changed_months = {
        month
        for month, folder in table.folders().items()
        if folders_before.get(month) != folder
    }
    assert changed_months == {"2024-02-01", "2024-03-01"}
    assert len(table.read(["2024-02-01"]).inputFiles()) == 1
    assert table.read().count() == 5


def test_event_compaction_preserves_dimensions_and_is_idempotent(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, "sale_events")
    compacted_df = compact_events(events_df).select(events_df.columns)
    assert_matches(
        build_dimension_rows(compacted_df, STORE).drop("seq"),
        awkward_dir,
        expected_sql.STORES,
    )
    assert (
        compact_events(compacted_df).count() == compacted_df.count() < events_df.count()
    )


def test_surrogate_keys_are_stable_across_loads(spark, work):
    sales = SurrogateKeySales(spark, work.path("sales"))
    sales.load(events(spark, {"store_name": "M", "store_city": "Old"}), Load("first"))
    new_events = [
        {"seq": 2, "store_name": "A"},
        {"seq": 3, "store_name": "M", "store_city": "New"},
    ]
    sales.load(
        events(spark, *new_events, {"seq": 4, "store_name": None}), Load("second")
    )
    assert collect_sorted_rows(
        sales.read(), "seq", "store_key", "store_name", "store_city"
    ) == [
        (1, 1, "M", "New"),
        (2, 2, "A", None),
        (3, 1, "M", "New"),
        (4, None, None, None),
    ]


def test_surrogate_keys_map_one_to_one_to_natural_keys(spark, awkward_dir, as_if_large):
    result = fact_with_store_supplier(spark, awkward_dir)
    assert_matches(
        result.drop("store_key", "supplier_key"),
        awkward_dir,
        expected_sql.FACTS_WITH_STORE_SUPPLIER,
    )
    for dimension in ("store", "supplier"):
        pairs = set(
            collect_sorted_rows(result, f"{dimension}_key", f"{dimension}_name")
        )
        assert (
            len(pairs)
            == len({key for key, _ in pairs})
            == len({name for _, name in pairs})
        )
        assert all((key is None) == (name is None) for key, name in pairs)


def test_only_fully_valid_files_are_loaded(spark, work, tmp_path):
    # The second file has a deliberately invalid number; the third has a record with a blank store name.
    header = (
        "sale_customer_id,sale_seller_id,sale_product_id,supplier_name,store_name\n"
    )
    bodies = [
        "1,1,1,s,good\n1,1,1,s,good\n",
        "1,1,1,s,two\nx,1,1,s,two\n",
        "1,1,1,s,three\n1,1,1,s, \n",
    ]
    folder = write_files(
        tmp_path,
        {f"mock_data ({i}).csv": header + body for i, body in enumerate(bodies, 1)},
    )
    load_valid_files(
        DropFolder(spark, folder).scan(),
        work.star,
        work.quarantine,
        Load.new(),
        work.path("report"),
    )
    assert collect_sorted_rows(work.star.read(STORE), "store_name") == [("good",)]
    assert work.star.read(FACT).count() == 2
    rejected_df = spark.read.parquet(work.path("report/rejected"))
    assert collect_sorted_rows(rejected_df, "file_path") == [
        ("mock_data (2).csv",),
        ("mock_data (3).csv",),
    ]


def test_backfill_overwrites_earlier_backfills_but_not_live_data(spark, work, tmp_path):
    live_df = messages(
        spark, [b'{"store_name": "A", "store_city": "live"}'], first_seq=0
    )
    load_messages(live_df, work.star, work.quarantine, Load.new(), (STORE, FACT))
    for name, body in {
        "first": "A,first\nB,first\nB,first\n",
        "second": "B,second\n",
    }.items():
        folder = write_files(
            tmp_path / name, {"mock_data.csv": "store_name,store_city\n" + body}
        )
        backfill(
            DropFolder(spark, folder).scan(), work.star, work.quarantine, Load(name)
        )
    assert collect_sorted_rows(work.star.read(STORE), "store_name", "store_city") == [
        ("A", "live"),
        ("B", "second"),
    ]
