"""Finding benchmark passages in training documents by winnowing, with built-in functions only.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003).
A window's fingerprint is the lowest hash of the k-grams inside it. Equal windows have equal fingerprints, so
no shared window is missed, and neighbouring windows mostly share theirs, so few fingerprints are joined. A hit
is then extended to the windows that chose it, and their words are compared exactly.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.llm.documents import (
    ascii_lower,
    join_results,
    index_range,
    elements_from,
    let,
    map_sliding_windows,
    select_texts,
    text_or_empty,
)
from tillstar.operators.joins import skew_join
from tillstar.scratch import ScratchSpace

# Runs of ASCII letters, digits and anything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` and `contaminated` to the documents.

    `benchmark` has `item_id` and `text`. Words ignore the case of A-Z and ASCII punctuation. Every `window`
    consecutive words of an item are searched for, and a shorter item as a whole. Words inside an occurrence
    are hit; `hit_spans` are their runs (word numbers from 0, end exclusive) and `item_ids` the items found,
    sorted. `gram` is the k of the k-grams: it changes the cost, never the result.

    A text that is null or has no words hits nothing, on either side. Rows with one `item_id` are one item, and
    an item whose id is null hits words without being listed. For repeated rows and odd columns see `documents`.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window.")
    with ScratchSpace(docs.sparkSession) as scratch:
        wanted = scratch.table(_item_windows(benchmark, window, gram))
        spans = {window} | {
            row.span for row in wanted.select("span").distinct().collect()
        }
        fingerprints = scratch.table(
            wanted.select("span", "fingerprint", "length").distinct()
        )
        hits = skew_join(
            _fingerprints(docs, sorted(spans), gram),
            fingerprints,
            ["span", "fingerprint"],
        )
        by_doc = scratch.table(
            hits.groupBy("doc").agg(
                expr("collect_set(struct(first, last, length)) AS hits")
            )
        )
        candidates = scratch.table(
            _expand_candidates(
                select_texts(docs).join(by_doc.hint("merge"), "doc"), window
            )
        )
        found = scratch.result(
            _verify_candidates(candidates, wanted.select("words", "item_id"))
        )
    counted = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    )
    return join_results(counted, found).withColumns(
        {
            "n_hit": coalesce("n_hit", lit(0)),
            "hit_spans": coalesce("hit_spans", array()),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": col("n_hit").isNotNull(),
        }
    )


def _tokenize() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD), 0)


def _item_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Each item's windows as `words`, with the `fingerprint` of their first `span` words.

    A window of full length is fingerprinted whole. A shorter one is found by its first k-gram, so that
    documents need no fingerprints of their own for every length.
    """

    def windows(words: Column) -> Column:
        starts = index_range(greatest(size(words) - window + 1, lit(1)))
        return transform(
            starts, lambda at: array_compact(array(*elements_from(words, at, window)))
        )

    rows = benchmark.select(
        "item_id", explode(let(_tokenize(), windows)).alias("window")
    )
    rows = rows.withColumn("length", size("window"))
    is_full = col("length") == window
    span = when(is_full, window).otherwise(least("length", lit(gram)))
    lowest = array_min(map_sliding_windows(col("window"), gram, xxhash64))
    first = xxhash64(*elements_from(col("window"), lit(0), gram))
    fingerprint = when(is_full, lowest).otherwise(first).alias("fingerprint")
    words = array_join("window", " ").alias("words")
    return (
        rows.filter("length > 0")
        .select("item_id", words, "length", span.alias("span"), fingerprint)
        .distinct()
    )


def _fingerprints(docs: DataFrame, spans: Iterable[int], gram: int) -> DataFrame:
    """One row per run of windows, starting at words `first` to `last`, that have the same fingerprint."""

    def winnowed(words: Column, span: int) -> Column:
        width = min(span, gram)
        chosen = map_sliding_windows(words, width, xxhash64)
        if span > width:
            chosen = let(
                chosen,
                lambda hashes: map_sliding_windows(hashes, span - width + 1, least),
            )
        return let(chosen, lambda fingerprints: _fingerprint_runs(fingerprints, span))

    runs = let(
        _tokenize(),
        lambda words: reduce(concat, (winnowed(words, span) for span in spans)),
    )
    return select_texts(docs).select("doc", inline(runs))


def _fingerprint_runs(chosen: Column, span: int) -> Column:
    def run(firsts: Column, first: Column, place: Column) -> Column:
        last = coalesce(get(firsts, place + 1), size(chosen)) - 1
        fields = (
            lit(span).alias("span"),
            chosen[first].alias("fingerprint"),
            first.alias("first"),
            last.alias("last"),
        )
        return struct(*fields)

    changes = F.filter(
        index_range(size(chosen)),
        lambda at: ~chosen[at].eqNullSafe(get(chosen, at - 1)),
    )
    return let(
        changes,
        lambda firsts: transform(
            firsts, lambda first, place: run(firsts, first, place)
        ),
    )


def _expand_candidates(hit_docs: DataFrame, longest: int) -> DataFrame:
    """The `words` of every window behind a hit, with its `start` and `length`."""

    def windows(words: Column, hit: Column) -> Column:
        def window(start: Column) -> Column:
            joined = array_join(
                F.slice(array(*elements_from(words, start, longest)), 1, hit["length"]),
                " ",
            )
            return struct(
                start.alias("start"),
                hit["length"].alias("length"),
                joined.alias("words"),
            )

        starts = F.filter(
            sequence(hit["first"], hit["last"]),
            lambda start: start + hit["length"] <= size(words),
        )
        return transform(starts, window)

    every = let(
        _tokenize(),
        lambda words: flatten(transform("hits", lambda hit: windows(words, hit))),
    )
    return hit_docs.select("doc", inline(every))


def _verify_candidates(candidates: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per document with a true occurrence: its hit words and items. Neither is multiplied by the other."""
    occurrences = skew_join(
        candidates, wanted.select("words").distinct(), ["words"], "left_semi"
    )
    covered = occurrences.selectExpr(
        "doc", "explode(sequence(start, start + length - 1)) AS word"
    )
    hit = covered.groupBy("doc").agg(sort_array(collect_set("word")).alias("hit"))
    runs = hit.selectExpr(
        "doc",
        "bigint(size(hit)) AS n_hit",
        """zip_with(filter(hit, (word, at) -> NOT get(hit, at - 1) <=> word - 1),
                    filter(hit, (word, at) -> NOT get(hit, at + 1) <=> word + 1),
                    (first, last) -> named_struct('start', first, 'end', last + 1)) AS hit_spans""",
    )
    holders = skew_join(
        candidates.select("doc", "words").distinct(),
        wanted,
        ["words"],
        keys_like=candidates,
    )
    return runs.join(
        holders.groupBy("doc").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        ),
        "doc",
    )
