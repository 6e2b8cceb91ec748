"""Ordered window operations that split large groups across tasks.

A regular window sorts each group in a single task, which fails when groups are heavily skewed or
there is only one group. These operators range-partition the rows by (keys, order) into slices of
roughly equal size and run the window per slice. The state that a slice needs from other slices
is passed in as a few extra rows.

For both operators `order` is ascending and must be unique within a group. Pass `max_rows`, an upper
bound on the row count, to avoid a count where possible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    from_json,
    get,
    inline,
    lag,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillstar.functions.costly import prevent_filter_pushdown
from tillstar.runtime import materialized, get_shuffle_partitions

# Tables with at most this many rows are not sliced, as a single task can sort them quickly.
MAX_UNSLICED_ROWS_KEY = "spark.tillstar.window.maxUnslicedRows"
DEFAULT_MAX_UNSLICED_ROWS = 100_000
SLICES_PER_TASK = 8


class RangeSlicer:
    """Range-partitions rows into slices by (keys, order).

    Boundary rows are sampled by hash, a few per shuffle partition, so their number does not grow
    with the table and the boundaries are stable across task retries.
    """

    def __init__(self, df: DataFrame, keys: list[str], order: list[str], max_rows: int):
        self._position = struct(*keys, *order)
        self._group = xxhash64(lit(0), *keys)
        self._type = ArrayType(df.select(*keys, *order).schema)
        self.cuts = []
        if max_rows > _get_max_unsliced_rows(df):
            stride = max(
                2,
                max_rows // (SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)),
            )
            sampled_df = df.filter(pmod(xxhash64(*keys, *order), lit(stride)) == 0)
            boundary = struct(
                self._position,
                to_json(self._position).alias("json"),
                self._group.alias("group"),
            )
            self.cuts = sampled_df.agg(sort_array(collect_set(boundary))).first()[0]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries before the row, and `_ends_slice`, true for boundary rows.

        Runs a binary search with one projection per level, each adding one bit to the slice index.
        """
        df = df.selectExpr("*", "0 AS _slice", "false AS _ends_slice")
        for level in reversed(range(max(1, len(self.cuts).bit_length()))):
            pivots_json = ",".join(
                boundary.json
                for boundary in self.cuts[2**level - 1 :: 2 ** (level + 1)]
            )
            pivot = get(from_json(lit(f"[{pivots_json}]"), self._type), "_slice")
            slice_index = when(
                pivot < self._position, expr("2 * _slice + 1")
            ).otherwise(expr("2 * _slice"))
            is_boundary = col("_ends_slice") | pivot.eqNullSafe(self._position)
            df = df.withColumns(
                {
                    "_slice": prevent_filter_pushdown(slice_index),
                    "_ends_slice": is_boundary,
                }
            )
        return df

    def cut_group(self) -> Column:
        """Return the row's group hash if the group contains a slice boundary, else null. Use after `assign`."""
        group_hashes = from_json(
            lit(str([boundary.group for boundary in self.cuts])), "array<bigint>"
        )
        return when(
            self._group.isin(
                get(group_hashes, col("_slice") - 1), get(group_hashes, "_slice")
            ),
            self._group,
        )


def with_previous_row(
    df: DataFrame, keys: list[str], order: list[str], max_rows: int | None = None
) -> DataFrame:
    """Add `previous`, the group's preceding row as a struct; null for the group's first row."""
    sliced_df = RangeSlicer(
        df, keys, order, df.count() if max_rows is None else max_rows
    ).assign(df)
    # Copy each slice's last row into the next slice, whose first row needs it for lag().
    overlapped_df = sliced_df.selectExpr(
        "*",
        "explode(if(_ends_slice, array(_slice, _slice + 1), array(_slice))) AS _seen_in",
    )
    window = Window.partitionBy(*keys, "_seen_in").orderBy(*order)
    values = struct(*(name for name in df.columns if name not in keys))
    lagged_df = overlapped_df.withColumn("previous", lag(values).over(window))
    return lagged_df.filter("_seen_in = _slice").drop(
        "_slice", "_ends_slice", "_seen_in"
    )


def with_running_totals(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    measures: dict[str, Column],
    max_rows: int | None = None,
) -> DataFrame:
    """Add `<name>`, the inclusive running total, and `<name>_total`, the group total, for each measure.

    Without keys the whole table is one group. A constant measure of 1 produces row numbers.
    """
    if max_rows is None or max_rows > _get_max_unsliced_rows(df):
        df = materialized(df)
        max_rows = df.count()
    slicer = RangeSlicer(df, keys, order, max_rows)
    sliced_df = slicer.assign(df).withColumns({**measures, "_side": lit(0)})
    if slicer.cuts:
        split_groups_df = sliced_df.withColumn("_group", slicer.cut_group()).filter(
            "_group IS NOT NULL"
        )
        sliced_df = sliced_df.unionByName(
            _sum_other_slices(split_groups_df, ["_group", *keys], list(measures)),
            allowMissingColumns=True,
        )
    window = Window.partitionBy(*keys, "_slice").orderBy("_side", *order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = {name: F.sum(name).over(running_window) for name in measures}
    group_totals = {f"{name}_total": F.sum(name).over(full_window) for name in measures}
    return (
        sliced_df.withColumns(running_totals | group_totals)
        .filter("_side = 0")
        .drop("_slice", "_ends_slice", "_side", "_group")
    )


def _sum_other_slices(
    sliced_df: DataFrame, keys: list[str], measure_names: list[str]
) -> DataFrame:
    """Return up to two rows per group and slice: the totals of all preceding slices and of all following ones."""
    slice_totals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in measure_names)
    )

    def sum_slices_on_side(side: int) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(col("_slice") * -side)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = struct(
            lit(side).alias("_side"),
            *(F.sum(name).over(window).alias(name) for name in measure_names),
        )
        return when(count("*").over(window) > 0, totals)

    side_totals_df = slice_totals_df.select(
        *keys,
        "_slice",
        array(sum_slices_on_side(-1), sum_slices_on_side(1)).alias("_beyond"),
    )
    return side_totals_df.select(*keys, "_slice", inline("_beyond")).filter(
        "_side IS NOT NULL"
    )


def _get_max_unsliced_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_UNSLICED_ROWS_KEY, str(DEFAULT_MAX_UNSLICED_ROWS))
    )
