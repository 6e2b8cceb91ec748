"""Quality rules whose cutoffs carry a guarantee on false rejections, with built-in functions only.

The method is Learn then Test (Angelopoulos et al., 2021). A third of the labelled documents proposes, for each
stratum and rule, the cutoff that makes the fewest errors. The rest is a holdout, on which a stratum's cutoffs
are tightened together from "reject nothing" towards the proposal for as long as an exact binomial test still
shows the false rejection rate to be within the limit. Testing in that fixed sequence costs no confidence, and
Bonferroni's correction divides it between the strata, so the guarantee holds for all of them at once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    ceil,
    col,
    concat_ws,
    desc,
    exp,
    expr,
    floor,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_arrays,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.llm.documents import (
    WHITE_SPACE,
    WORD,
    index_range,
    let,
    map_sliding_windows,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from tillstar.operators.joins import skew_join
from tillstar.scratch import ScratchSpace

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL = r"[#*$%&|<>]"
# Each rule is a share, as (part, whole), that is suspicious when high. Cutoffs are whole percentages.
QUALITY_RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_word_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
DISABLED_CUTOFF = 100


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts on which the rules rest, and `base_failed`: too few words, or too many repeated ones.

    `n_dup_lines` counts lines with a word that equal an earlier line; `n_repeat_words` the words inside any
    five-word window that occurs twice. A null or empty text counts zero throughout, and so fails. Each row is
    measured whole and by itself, and the counts replace input columns of the same names.
    """
    text = text_or_empty()

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
            "n_word_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    word_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
    )
    measured = expand_struct(
        docs,
        let(
            all_words, lambda words: let(word_lines, lambda lines: counts(words, lines))
        ),
    )
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return measured.withColumn("base_failed", expr(failed))


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    pool_below: int = 0,
) -> DataFrame:
    """One row per stratum: `cutoffs` by rule, `pooled`, and the holdout's `n_good`, `n_rejected` and `n_allowed`.

    With probability `confidence`, the cutoffs reject in every stratum at most `max_false_rejection` of the
    good documents that pass the base, provided that the labelled ones are a random sample. A stratum whose
    holdout is too small to show this gets no row, and is then not filtered. Null is a stratum like any other.

    Strata with fewer than `pool_below` good documents in the proposing third are tested as one. They share their
    cutoffs, and the guarantee holds for them together, not for each. The holdout has no say in who is pooled.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad; null and contradictory labels are ignored.
    Documents with equal counts, copies above all, are no independent trials and count once.
    """
    with ScratchSpace(measured.sparkSession) as scratch:
        examples = scratch.table(
            _pool_small_strata(
                scratch.table(_split_labelled_examples(measured, labels, stratum)),
                pool_below,
            )
        )
        proposals = scratch.table(_propose_cutoffs(examples.filter("proposes")))
        level = (1 - confidence) / max(1, proposals.count())
        holdout = skew_join(
            examples.filter("good AND NOT proposes"), proposals, ["stratum"]
        )
        slack = _find_min_slack(holdout, max_false_rejection, level)
        loosened = transform(
            "proposed",
            lambda cutoff: least(cutoff + col("slack"), lit(DISABLED_CUTOFF)),
        )
        cutoffs = map_from_arrays(lit(list(QUALITY_RULES)), loosened).alias("cutoffs")
        report = (
            col("member").alias("stratum"),
            cutoffs,
            "stratum.pooled",
            "n_good",
            "n_rejected",
            "n_allowed",
        )
        members = examples.select("stratum", "member").distinct()
        return scratch.result(
            proposals.join(slack, "stratum").join(members, "stratum").select(*report)
        )


def apply_cutoffs(
    measured: DataFrame, thresholds: DataFrame, stratum: str
) -> DataFrame:
    """Add `failed_rules`, those over their stratum's cutoff, and `kept`: whether neither they nor the base fail."""
    key = unique_column_name(measured, "_stratum")
    limits = unique_column_name(measured, "_cutoffs")
    cutoffs = thresholds.select(
        _null_safe_key("stratum").alias(key), col("cutoffs").alias(limits)
    )
    joined = skew_join(
        measured.withColumn(key, _null_safe_key(stratum)), cutoffs, [key], "left"
    )
    failed = array_compact(
        array(
            *(
                when(_rule_percentage(rule) > col(limits)[rule], rule)
                for rule in QUALITY_RULES
            )
        )
    )
    return joined.withColumns(
        {"failed_rules": failed, "kept": ~col("base_failed") & (size(failed) == 0)}
    ).drop(key, limits)


def max_allowed_rejections(trials: Column, rate: float, level: float) -> Column:
    """The largest k with P(Binomial(trials, rate) <= k) <= level, or -1. Exact, and summed in logarithms."""

    def step(state: Column, k: Column) -> Column:
        term = state["term"] + log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        total = greatest(term, state["total"]) + log1p(
            exp(-F.abs(term - state["total"]))
        )
        allowed = when(state["total"] <= math.log(level), k).otherwise(state["allowed"])
        return struct(
            term.alias("term"), total.alias("total"), allowed.alias("allowed")
        )

    none = trials * math.log1p(-rate)
    start = struct(none.alias("term"), none.alias("total"), lit(-1).alias("allowed"))
    # The median of a binomial is within one of its mean, so a level under one half is passed by then.
    reach = least(ceil(trials * rate) + 1, trials) if level < 0.5 else trials
    return aggregate(index_range(reach.cast("int")), start, step)["allowed"]


def _count_repeated_words(words: Column) -> Column:
    """Equal windows are neighbours once sorted. Hashes spare most texts that sort, but decide nothing else."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["words"].isin(
                get(ordered, at - 1)["words"], get(ordered, at + 1)["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        added = transform(
            repeated,
            lambda start, at: least(start - get(repeated, at - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    hashes = map_sliding_windows(words, REPEAT_WINDOW, xxhash64)
    windows = map_sliding_windows(
        words, REPEAT_WINDOW, lambda *window: concat_ws(" ", *window)
    )
    entries = transform(
        windows, lambda window, at: struct(window.alias("words"), at.alias("start"))
    )
    exact = let(let(sort_array(entries), repeated_starts), covered)
    return when(
        size(array_distinct(hashes)) < size(words) - REPEAT_WINDOW + 1, exact
    ).otherwise(0)


def _rule_percentage(rule: str) -> Column:
    part, whole = QUALITY_RULES[rule]
    return expr(f"int(100 * ({part}) div greatest({whole}, 1))")


def _null_safe_key(stratum: str) -> Column:
    """Inside a struct, null equals null in a join."""
    return struct(col(stratum).alias("value"))


def _split_labelled_examples(
    measured: DataFrame, labels: DataFrame, stratum: str
) -> DataFrame:
    """The distinct labelled documents that pass the base, each on the side that its counts' hash picks."""
    verdicts = labels.groupBy("doc_id").agg(
        F.min("quality").alias("lowest"), F.max("quality").alias("highest")
    )
    agreed = verdicts.filter("lowest = highest").selectExpr(
        "doc_id", "highest = 1 AS good"
    )
    digest = xxhash64(
        *(expr(count) for share in QUALITY_RULES.values() for count in share)
    ).alias("digest")
    shares = array(*map(_rule_percentage, QUALITY_RULES)).alias("shares")
    passing = measured.filter("NOT base_failed").select(
        "doc_id", _null_safe_key(stratum).alias("stratum"), digest, shares
    )
    return (
        passing.join(agreed, "doc_id")
        .drop("doc_id")
        .distinct()
        .selectExpr("*", "pmod(digest, 3) = 0 AS proposes")
    )


def _pool_small_strata(examples: DataFrame, pool_below: int) -> DataFrame:
    """The examples with the small strata merged into one; `member` is the stratum that each came from."""
    sizes = examples.groupBy("stratum").agg(
        (expr("count_if(good AND proposes)") < pool_below).alias("pooled")
    )
    merged = expr("struct(if(pooled, NULL, stratum.value) AS value, pooled)")
    return skew_join(examples, sizes, ["stratum"]).withColumns(
        {"member": col("stratum.value"), "stratum": merged}
    )


def _propose_cutoffs(examples: DataFrame) -> DataFrame:
    """Per stratum, the `proposed` cutoffs: halfway between the two shares where cutting gains most, if any does."""
    shares = examples.select(
        "stratum", "good", posexplode("shares").alias("rule", "share")
    )
    bins = shares.groupBy("stratum", "rule", "share").agg(
        expr("sum(if(good, -1, 1)) AS gain")
    )
    downwards = Window.partitionBy("stratum", "rule").orderBy(desc("share"))
    halfway = floor((col("share") + lead("share").over(downwards)) / 2).cast("int")
    cuts = bins.withColumns({"gain": F.sum("gain").over(downwards), "cutoff": halfway})
    best = expr(
        f"coalesce(max(struct(gain, cutoff)) FILTER (WHERE gain > 0 AND cutoff >= 0).cutoff, {DISABLED_CUTOFF})"
    )
    by_rule = cuts.groupBy("stratum", "rule").agg(best.alias("cutoff"))
    return by_rule.groupBy("stratum").agg(
        expr("sort_array(collect_list(struct(rule, cutoff))).cutoff AS proposed")
    )


def _find_min_slack(holdout: DataFrame, rate: float, level: float) -> DataFrame:
    """Per stratum, the least `slack` that the cutoffs need to pass the test.

    Rejections only fall as the slack grows, so the last hypothesis of the sequence to pass is the least that does.
    """
    needed = "greatest(0, array_max(zip_with(shares, proposed, (share, cutoff) -> share - cutoff))) AS slack"
    counts = holdout.selectExpr("stratum", needed).groupBy("stratum", "slack").count()
    whole = Window.partitionBy("stratum")
    beyond = F.sum("count").over(whole.orderBy(desc("slack"))) - col("count")
    tests = counts.withColumns(
        {"n_good": F.sum("count").over(whole), "n_rejected": beyond}
    )
    passed = tests.withColumn(
        "n_allowed", max_allowed_rejections(col("n_good"), rate, level)
    )
    by_stratum = passed.filter("n_rejected <= n_allowed").groupBy(
        "stratum", "n_good", "n_allowed"
    )
    return by_stratum.agg(
        F.min("slack").alias("slack"), F.max("n_rejected").alias("n_rejected")
    )
