"""Similarity join that finds strings within edit distance 2 without comparing all pairs.

Split the shorter string of a pair into five segments. Two edits affect at most two of them, so the other
three appear unchanged in the longer string, offset by the edited segments' length changes. Strings are
joined on hashes of those three segments, and edit distance is computed only for the candidate pairs.
There are no false negatives. Based on Li et al., "Pass-Join" (VLDB 2011), with more segments so that
a common first name alone does not produce a candidate pair.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from tillstar.operators.joins import skew_join
from tillstar.runtime import checkpoint_reliably, get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 5
# In blocks up to this size all strings share one signature, as comparing all pairs is cheaper than hashing.
_SMALL_BLOCK_SIZE = 8
_LENGTH_DELTAS = [
    (a, b)
    for a in range(-1, 3)
    for b in range(-1, 3)
    if abs(a) + abs(b) <= MAX_EDIT_DISTANCE and a + b >= 0
]


def find_similar_texts(df: DataFrame) -> DataFrame:
    """Return each pair of similar but unequal `text`s in a `block` once, as `block`, `text_a`, `text_b`, `edits`."""
    distinct_df = df.select("block", "text").distinct()
    with_block_size_df = skew_join(
        distinct_df, distinct_df.groupBy("block").count().filter("count > 1"), ["block"]
    )
    # Each string explodes into up to 80 rows, so partitions sized by input bytes would be far too large.
    texts_df = checkpoint_reliably(
        with_block_size_df.repartition(
            get_shuffle_partitions(df.sparkSession), "block", "text"
        )
    )
    longer_df = _build_signatures(texts_df, _LENGTH_DELTAS).withColumnRenamed(
        "text", "text_b"
    )
    shorter_df = _build_signatures(texts_df, [(0, 0)]).withColumnRenamed(
        "text", "text_a"
    )
    return (
        skew_join(
            longer_df,
            shorter_df,
            ["block", "signature"],
            many_to_many=True,
            keys_like=shorter_df,
        )
        .filter("(length(text_a), text_a) < (length(text_b), text_b)")
        .select(
            "block",
            "text_a",
            "text_b",
            levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).alias("edits"),
        )
        .filter("edits > 0")
        .distinct()
    )


def _build_signatures(
    texts_df: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash each string's unedited segments, assuming segments `i` and `j` changed length by `di` and `dj`."""
    cases = ", ".join(
        f"({i}, {j}, {di}, {dj})"
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for di, dj in length_deltas
    )
    exploded_df = texts_df.selectExpr(
        "*",
        f"inline_outer(if(count > {_SMALL_BLOCK_SIZE}, array({cases}), NULL)) AS (i, j, di, dj)",
    )

    def get_offset(segment: str) -> str:
        return f"int(({segment}) * n DIV {_NUM_SEGMENTS})"

    prefix = f"left(text, {get_offset('i')})"
    middle = f"substr(text, {get_offset('i + 1')} + di + 1, {get_offset('j')} - {get_offset('i + 1')})"
    suffix = f"substr(text, {get_offset('j + 1')} + di + dj + 1)"
    with_length_df = exploded_df.withColumn("n", expr("length(text) - di - dj"))
    return with_length_df.selectExpr(
        "block", "text", f"xxhash64(n, i, j, {prefix}, {middle}, {suffix}) AS signature"
    )
