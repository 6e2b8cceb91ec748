"""Column expressions that identify sales files in a drop folder and define their ingestion order."""

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lower, regexp_extract, struct, when

# Data files are named like `MOCK_DATA (3).csv`. `MOCK_DATA.csv` sorts first, and all other
# unnumbered files get UNNUMBERED_RANK.
FILE_NAME_MARKER = "mock_data"
SUFFIX = ".csv"
UNNUMBERED_RANK = "999"


def is_data_file(path_col: str = "file_path") -> Column:
    """Check whether the relative path is a sales file at the top level of the drop folder."""
    name = lower(path_col)
    return ~name.contains("/") & name.contains(FILE_NAME_MARKER) & name.endswith(SUFFIX)


def file_sort_key(path_col: str = "file_path") -> Column:
    """Build a sort key that orders data files by rank, then lowercase name, then original name.

    Ranks are compared as digit strings, shortest first, so that large numbers in file names cannot overflow.
    """
    name = lower(path_col)
    number = regexp_extract(name, r"\(0*([0-9]+)\)", 1)
    rank = (
        when(name == FILE_NAME_MARKER + SUFFIX, "0")
        .when(number == "", UNNUMBERED_RANK)
        .otherwise(number)
    )
    return struct(
        length(rank).alias("digits"),
        rank.alias("rank"),
        name.alias("folded"),
        col(path_col).alias("name"),
    )
