"""Equi-joins that handle data skew by salting hot keys."""

import math
import re
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from tillstar.runtime import can_auto_broadcast, get_shuffle_partitions

# Keys that produce at most this many joined rows are not salted.
MAX_UNSALTED_ROWS_KEY = "spark.tillstar.join.maxUnsaltedRows"
DEFAULT_MAX_UNSALTED_ROWS = 50_000
_UNHASHABLE_TYPE_PATTERN = re.compile(r"map<|variant(?!:)")


class KeySalter:
    """Salts hot keys on the left side of a join and replicates only their right-side rows, once per salt bucket.

    Key frequencies are computed once from `df`; null counts as a key. Join both sides on the `on` columns.
    Set `many_to_many` when a key has about as many rows on the right as on the left.
    """

    def __init__(self, df: DataFrame, keys: list[str], many_to_many: bool = False):
        key_hash = f"xxhash64({', '.join(f'cast(`{name}` AS {dtype})' for name, dtype in df.select(keys).dtypes)})"
        hot_keys = _find_hot_keys(df, key_hash, power=2 if many_to_many else 1)
        cases = " ".join(
            f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {num_buckets}"
            for num_buckets, hashes in hot_keys.items()
        )
        self._parts = f"CASE {cases} ELSE 1 END" if hot_keys else None
        self.part = f"_part_{uuid.uuid4().hex[:8]}"
        self.on = [*keys, self.part] if hot_keys else keys

    def deal(self, left_df: DataFrame) -> DataFrame:
        # The partition ID spreads duplicate rows across buckets and, unlike rand(), is stable across task retries.
        hash_args = "".join(
            f"{_quote_identifier(name)}, "
            for name, dtype in left_df.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        )
        salt_expr = (
            f"pmod(hash({hash_args}spark_partition_id()), {self._parts}) AS {self.part}"
        )
        return left_df.selectExpr("*", salt_expr) if self._parts else left_df

    def repeat(self, right_df: DataFrame) -> DataFrame:
        salt_expr = f"explode(sequence(0, {self._parts} - 1)) AS {self.part}"
        return right_df.selectExpr("*", salt_expr) if self._parts else right_df


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: list[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join whose left-side join keys may be skewed.

    If the right side is under the session's broadcast threshold, Spark broadcasts it. Otherwise
    hot keys are salted, which, unlike AQE skew handling, also works when a side is an aggregate.
    `keys_like` is a cheaper DataFrame with the same keys as `left_df`, used to count them. In a `many_to_many`
    join a small right side can still produce a large result, so hot keys are salted even with a broadcast.
    """
    can_broadcast = can_auto_broadcast(right_df)
    if can_broadcast and not many_to_many:
        return left_df.join(right_df, on, how)
    salter = KeySalter(left_df if keys_like is None else keys_like, on, many_to_many)
    salted_df = salter.deal(left_df)
    if many_to_many and salter.on != on:
        salted_df = salted_df.repartition(
            get_shuffle_partitions(left_df.sparkSession), *salter.on
        )
    return salted_df.join(salter.repeat(right_df), salter.on, how).drop(salter.part)


def join_lookup_tables(
    df: DataFrame, lookups_by_key: dict[str, DataFrame]
) -> DataFrame:
    """Left join each lookup table on its join key, which must be unique in that table.

    All input rows are preserved: where a key is null or unmatched, that table's columns are null.
    """
    joined_df = df
    for key, lookup_df in lookups_by_key.items():
        joined_df = skew_join(joined_df, lookup_df, [key], "left", keys_like=df)
    lookup_columns = [
        name
        for key, lookup_df in lookups_by_key.items()
        for name in lookup_df.columns
        if name != key
    ]
    return joined_df.selectExpr(*df.columns, *lookup_columns)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _find_hot_keys(df: DataFrame, key_hash: str, power: int) -> dict[int, list[str]]:
    """Return the hashes of the hot keys, grouped by their number of salt buckets (a power of two).

    At most one key per shuffle partition can exceed the average partition size, so no more are collected.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    max_unsalted_rows = int(
        df.sparkSession.conf.get(MAX_UNSALTED_ROWS_KEY, str(DEFAULT_MAX_UNSALTED_ROWS))
    )
    join_sizes_df = df.groupBy(expr(f"{key_hash} AS key")).agg(
        F.pow(count("*"), power).alias("work")
    )
    hot_keys = (
        join_sizes_df.filter(col("work") > max_unsalted_rows)
        .orderBy(desc("work"))
        .limit(num_partitions)
        .collect()
    )
    target_bucket_size = (
        max(max_unsalted_rows, sum(row.work for row in hot_keys) / num_partitions) / 4
    )
    hashes_by_bucket_count = defaultdict(list)
    for row in hot_keys:
        hashes_by_bucket_count[
            2 ** max(0, math.ceil(math.log2(row.work / target_bucket_size)))
        ].append(f"{row.key}L")
    return hashes_by_bucket_count
