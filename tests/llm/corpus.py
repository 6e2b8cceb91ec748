"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_matches, database, table

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# The operators' internal column names, added as extra input columns to detect name collisions.
CONFLICTING_COLUMNS = [
    "doc",
    "_doc",
    "_fields",
    "key",
    "salt",
    "start",
    "words",
    "block",
    "node",
    "pattern",
    "odd.name",
]
SENTENCE = "Ünïcode 🐈 and\tTABS\x0b with a\xa0hard space, long enough to be shared by several documents"
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (903, SENTENCE),
    (903, SENTENCE),
    (904, SENTENCE),
    (-(2**63), SENTENCE.swapcase()),
    (2**63 - 1, "nul\0inside"),
    (None, SENTENCE),
]


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from `rows`, adding extra columns that collide with internal column names."""
    return table(spark, schema, rows).selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_results(df: DataFrame, input_rows: list[tuple], *columns: str) -> dict:
    """Collect `columns` into a dict keyed by `doc_id`.

    Asserts that the row count and extra columns are preserved, and that rows sharing a `doc_id` have equal results.
    """
    output_rows = df.collect()
    assert len(output_rows) == len(input_rows)
    assert all(row[name] == name for row in output_rows for name in CONFLICTING_COLUMNS)
    results = {row.doc_id: tuple(row[name] for name in columns) for row in output_rows}
    assert all(
        results[row.doc_id] == tuple(row[name] for name in columns)
        for row in output_rows
    )
    return results


def in_order(rows: Iterable[tuple]) -> dict[int | None, str]:
    """Map each `doc_id` to its text, in the operators' sort order (ascending ID, nulls first)."""
    return {
        row[0]: row[1] or ""
        for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    }


def split_words(text: str) -> list[str]:
    return [word.decode() for word in text.encode().split()]


@cache
def corpus_database(data_dir: str):
    connection = database(data_dir)
    for name in ("documents", "benchmark", "labels", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def read_rows(data_dir: str, sql: str) -> list[tuple]:
    return corpus_database(data_dir).sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    corpus_database(data_dir)
    assert_matches(actual_df, data_dir, sql)
