"""Document conventions and text expressions shared by all corpus operators.

An operator reads the columns `doc_id` and `text` and returns its input rows with result columns added:

- Null text is treated as an empty string. A null `doc_id` is a valid id and sorts first.
- Rows with the same id and text count as one document, and each of them receives the same result.
- Rows with the same id but different text are distinct documents, ordered by a hash of the text.
- A result column overwrites an input column with the same name. No other input column is read or changed.
- Empty input produces empty output.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
DOC_TYPE = "struct<id: bigint, variant: bigint>"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with the replacement character so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(column))


def doc_key() -> Column:
    """Build the composite key `doc`, used to identify and sort documents."""
    return struct(
        col("doc_id").cast("bigint").alias("id"),
        xxhash64(text_or_empty()).alias("variant"),
    ).alias("doc")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc` and a non-null `text`, so intermediate columns cannot collide with input columns."""
    return docs.select(doc_key(), text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, keyed by `doc`, onto the documents.

    Results grow with the corpus and are much larger in memory than on disk, so they are never broadcast.
    """
    join_key = unique_column_name(docs, "_doc")
    keyed_docs = docs.withColumn(join_key, doc_key()).drop(*results.drop("doc").columns)
    return keyed_docs.join(
        results.withColumnRenamed("doc", join_key).hint("merge"), join_key, "left"
    ).drop(join_key)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten an expensive struct expression into columns, evaluating it once per row."""
    temp_name = unique_column_name(df, "_fields")
    nested = df.withColumn(temp_name, explode(array(struct_col)))
    return (
        nested.drop(*nested.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per document. If duplicates differ in other columns, an arbitrary row is kept."""
    key = unique_column_name(docs, "_doc")
    return docs.withColumn(key, doc_key()).dropDuplicates([key]).drop(key)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def elements_from(values: Column, start: Column, count: int) -> list[Column]:
    """Return `count` elements from index `start`, with nulls past the end of the array.

    Avoids `slice`, which would copy the whole array when used inside a lambda.
    """
    return [get(values, start + offset if offset else start) for offset in range(count)]


def map_sliding_windows(
    values: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Apply `func` to each sliding window of `width` consecutive values."""
    return transform(
        index_range(size(values) - width + 1),
        lambda i: func(*elements_from(values, i, width)),
    )
