"""Validation rules that determine whether a dimension accepts or rejects an event."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillstar.model import StarColumn, StarTable


def _exceeds_limit_sql(column: StarColumn) -> str:
    # Check the byte length first: it is cheap and avoids counting characters for almost all values.
    name, limit = f"`{column.field}`", column.limit
    return f"({name} IS NOT NULL AND octet_length({name}) > {limit} AND length(rtrim({name})) > {limit})"


def _any_exceeds_limit_sql(dimension: StarTable) -> str:
    return " OR ".join(map(_exceeds_limit_sql, dimension.limited)) or "false"


def exceeds_length_limit(column: StarColumn) -> Column:
    """Check whether the event's value exceeds the column's length limit in code points, ignoring trailing spaces."""
    return expr(_exceeds_limit_sql(column))


def accepts(dimension: StarTable) -> Column:
    """Check whether the event has a non-null dimension key and satisfies the dimension's length limits."""
    return expr(
        f"`{dimension.key.field}` IS NOT NULL AND NOT ({_any_exceeds_limit_sql(dimension)})"
    )


def refusal(dimension: StarTable) -> Column:
    """Return the rejection reason, or null if the event is valid. `null_key` takes precedence over `too_long`."""
    return expr(f"""
        CASE WHEN `{dimension.key.field}` IS NULL THEN 'null_key'
             WHEN {_any_exceeds_limit_sql(dimension)} THEN 'too_long'
        END""")
