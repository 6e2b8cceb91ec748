"""Sale dates and calendar periods, independent of the session's time zone and parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    month,
    pmod,
    unix_micros,
    year,
)

_MONTH_DAY_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parsed_date(name: str) -> Column:
    """Parse a month/day/year string column, returning null unless the entire value is a valid date."""
    return expr(f"""
        CASE WHEN `{name}` RLIKE r'{_MONTH_DAY_YEAR}'
             THEN try_cast(regexp_replace(`{name}`, r'{_MONTH_DAY_YEAR}', '$3-$1-$2') AS date)
        END""")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    width = lit(bucket_seconds * 1_000_000)
    return call_function("div", micros - pmod(micros, width), width)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket(timestamp, 86_400).cast("int"))


def month_index(date: Column | str) -> Column:
    """Return a month index that is continuous across years, for computing month differences."""
    return year(date) * 12 + month(date)
