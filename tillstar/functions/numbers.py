"""Column expressions for parsing numbers from cleaned text and summing amounts and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

# Spark's casts also accept `1d`, `0x1p3` and `nan`, so validate the format before casting.
_DIGITS_AND_POINT = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_INTEGER = r"^[+-]?[0-9]++\z"
_FIXED_POINT = rf"^{_DIGITS_AND_POINT}\z"
_NUMBER = rf"^{_DIGITS_AND_POINT}(?:[eE][+-]?[0-9]++)?\z"


def is_number_text(name: str) -> Column:
    """Check whether the string is numeric: ASCII digits with an optional sign, decimal point and exponent."""
    return expr(f"`{name}` RLIKE r'{_NUMBER}'")


def parse_number(name: str, data_type: str) -> Column:
    """Parse a string column as `data_type`, returning null for non-numeric or out-of-range values.

    Integer types truncate toward zero and decimal types round half away from zero. Values in the type's
    plain format are cast directly, so 64-bit IDs keep full precision; other formats are cast via double.
    """
    plain_pattern = _FIXED_POINT if data_type.startswith("decimal") else _INTEGER
    return expr(f"""
        CASE WHEN `{name}` RLIKE r'{plain_pattern}' THEN try_cast(`{name}` AS {data_type})
             WHEN `{name}` RLIKE r'{_NUMBER}' THEN try_cast(try_cast(`{name}` AS double) AS {data_type})
        END""")


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast("decimal(22,2)")


def unit_sum(quantity: Column | str) -> Column:
    """Sum the non-null quantities, returning 0 if there are none."""
    return coalesce(F.sum(quantity), lit(0))
