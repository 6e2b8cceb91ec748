"""Line-level deduplication across documents, to remove boilerplate such as notices, menus and signatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tillstar.llm.documents import (
    WHITE_SPACE,
    ascii_lower,
    join_results,
    index_range,
    let,
    select_texts,
    text_or_empty,
    expand_struct,
)
from tillstar.runtime import get_shuffle_partitions
from tillstar.scratch import ScratchSpace

LINE_HASH_COLUMNS = ["high", "low"]


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove frequent lines from `text` and add `n_lines`, `n_dropped` and `dropped_lines` (zero-based positions).

    Text is split on line feeds. Lines are normalised (ASCII whitespace trimmed, A-Z lowercased) and compared
    by 128-bit hash. A normalised line of at least `min_length` code points that occurs in at least `min_documents`
    documents is removed from all but the one with the highest document key, which keeps every occurrence.
    Null or empty text counts as one empty line. See `documents` for how duplicate rows and unusual columns are handled.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.table(_hash_lines(docs, min_length))
        frequent_lines = scratch.table(_find_frequent_lines(lines, min_documents))
        duplicates = lines.join(
            frequent_lines.hint("merge"), [*LINE_HASH_COLUMNS, "salt"]
        ).filter("doc != keeper")
        positions = sort_array(collect_set("position")).alias("dropped_lines")
        dropped_lines = scratch.result(duplicates.groupBy("doc").agg(positions))
    return expand_struct(
        join_results(docs, dropped_lines),
        let(split(text_or_empty(), "\n"), _rebuild_text),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one narrow, hashed row per line that meets `min_length`. The salt spreads hot keys across all tasks."""
    lines = select_texts(docs).select(
        "doc", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    keyed_lines = lines.filter(length(stripped) >= min_length).withColumn(
        "key", ascii_lower(stripped)
    )
    salt = pmod(F.hash("doc"), lit(get_shuffle_partitions(docs.sparkSession))).alias(
        "salt"
    )
    hashes = xxhash64("key").alias("high"), xxhash64(lit(1), "key").alias("low")
    return keyed_lines.select("doc", "position", *hashes, salt)


def _find_frequent_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return line hashes found in at least `min_documents` documents and their `keeper`, one row per observed salt."""
    by_hash = lines.drop("position").distinct().groupBy(*LINE_HASH_COLUMNS)
    doc_counts = by_hash.agg(
        count("*").alias("n"),
        F.max("doc").alias("keeper"),
        collect_set("salt").alias("salts"),
    )
    return doc_counts.filter(col("n") >= min_documents).select(
        *LINE_HASH_COLUMNS, "keeper", explode("salts").alias("salt")
    )


def _rebuild_text(lines: Column) -> Column:
    dropped_positions = coalesce("dropped_lines", array())
    retained_lines = transform(
        array_except(index_range(size(lines)), dropped_positions), lambda i: lines[i]
    )
    return struct(
        array_join(retained_lines, "\n").alias("text"),
        size(lines).cast("bigint").alias("n_lines"),
        size(dropped_positions).cast("bigint").alias("n_dropped"),
        dropped_positions.alias("dropped_lines"),
    )
