"""End-to-end tests that run CLI commands in sequence, as an operator would."""

import re

import pytest

from tests.support import write_files
from tillstar.cli import main
from tillstar.sinks.database import create_schema

HEADER = "sale_customer_id,sale_seller_id,sale_product_id,store_name,supplier_name\n"


@pytest.fixture
def command(spark, capsys):
    def run(*args: str, status: int = 0) -> dict[str, int]:
        assert main(list(args)) == status
        return {
            name: int(count)
            for name, count in re.findall(
                r"\|(\w+) *\|(\d+) *\|\n", capsys.readouterr().out
            )
        }

    return run


def test_new_files_load_incrementally_after_full_run(command, tmp_path):
    folder = write_files(
        tmp_path / "drop", {"mock_data (2).csv": HEADER + "1,1,1,a,b\n2,1,1,a,b\n"}
    )
    topic, target, state = (
        [f"--{name}", f"{tmp_path}/{name}"] for name in ("topic", "target", "state")
    )
    assert (
        command("run", "--folder", folder, *topic, *target, *state)["fact_sales"] == 2
    )
    write_files(tmp_path / "drop", {"mock_data (1).csv": HEADER + "2,1,1,a,b\n"})
    command("publish", "--folder", folder, *topic, *state)
    counts = command("load", *topic, *target, *state)
    assert (counts["fact_sales"], counts["dim_customer"], len(counts)) == (3, 2, 6)
    assert command("load", "--replay", *topic, *target, *state) == counts | {
        "fact_sales": 6
    }
    assert command("redrive", *target, *state) == counts | {"fact_sales": 6}
    command("lag", *topic, *target, *state)
    command("reset", *target, *state)
    assert set(command("report", *target).values()) == {0}
    assert command("load", *topic, *target, *state) == counts
    assert command(
        "run", "--keep-star", "--folder", folder, *topic, *target, *state
    ) == counts | {"fact_sales": 6}


def test_full_run_overwrites_existing_database_rows(spark, command, tmp_path):
    database = create_schema(spark)
    folder = write_files(
        tmp_path / "drop", {"mock_data.csv": HEADER + "1,1,1,a,b\n,1,1,a,b\n"}
    )
    topic = ["--topic", f"{tmp_path}/topic"]
    target = [
        "--target",
        database.url,
        "--schema",
        database.schema,
        "--state",
        f"{tmp_path}/state",
    ]
    assert command("backfill", "--folder", folder, *target)["fact_sales"] == 2
    assert command("run", "--folder", folder, *topic, *target)["fact_sales"] == 2
    command("load", "--strict", *topic, *target, status=1)


def test_runs_job_by_name(spark, command, small_dir, tmp_path):
    command(
        "job",
        "plans.star_load.star_load_report",
        "--data-dir",
        small_dir,
        "--output",
        f"{tmp_path}/report",
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 6
