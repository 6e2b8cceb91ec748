"""Deduplication of ordered upserts to the latest record per key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def latest_per_key(
    rows: DataFrame, keys: list[str], order: str | list[str] = "seq"
) -> DataFrame:
    """Return the full row with the highest `order` per key, including its nulls. A null `order` sorts lowest.

    Uses an aggregate rather than a window: partial aggregation reduces each task to one row per key
    before the shuffle, so a hot key with a third of the input costs no more than any other.
    """
    order = [order] if isinstance(order, str) else order
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    struct_fields = ", ".join(f"`{name}`" for name in (*order, *value_columns))
    latest_df = rows.groupBy(*keys).agg(
        expr(f"max(struct({struct_fields})) AS _winner")
    )
    return latest_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_winner.`{name}`" for name in rows.columns)
    )
