"""Market basket analysis. A basket is the set of products one customer bought from one seller on one day.

A walk-in account's basket can contain much of the catalogue, which would make the number of pairs explode. To avoid
this, products below the minimum support are pruned first, and wide baskets are never expanded into product pairs.
Products in exactly the same wide baskets form an *equivalence class*, and only classes are paired. Results stay exact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tillstar.model import FACT
from tillstar.operators.joins import skew_join, join_lookup_tables
from tillstar.operators.pagerank import pagerank
from tillstar.operators.star import union_all
from tillstar.scratch import ScratchSpace
from tillstar.sources.tables import read_stored

BASKET_KEY = ["customer_id", "seller_id", "sale_date"]
WIDE_BASKET_THRESHOLD = 256
_PAIR_KEY = ["stem", "product_a", "product_b"]
_CLASS_PAIR_KEY = ["stem", "class_a", "class_b"]


class _Baskets:
    """Distinct items (`stem`, `basket`, `product`), split into narrow and wide baskets by item count.

    Items are paired only within the same `stem`, the itemset prefix, which is empty for plain pairs.
    `classes` is None if no basket is wide.
    """

    def __init__(self, scratch: ScratchSpace, items_df: DataFrame, wide: int):
        group_cols = ["stem", "basket"]
        wide_baskets_df = scratch.table(
            items_df.groupBy(*group_cols).count().filter(col("count") > wide)
        )
        self._scratch = scratch
        self.narrow = items_df
        self.classes = None
        if wide_baskets_df.isEmpty():
            return
        flagged_df = scratch.table(
            skew_join(items_df, wide_baskets_df, group_cols, "left")
        )
        self.narrow = flagged_df.filter("count IS NULL")
        self.wide = flagged_df.filter("count IS NOT NULL")
        basket_set_hash = expr(
            "array(bit_xor(xxhash64(basket)), bit_xor(xxhash64(1, basket))) AS class"
        )
        self.classes = scratch.table(
            self.wide.groupBy("stem", "product").agg(basket_set_hash)
        )
        basket_classes_df = (
            skew_join(self.wide, self.classes, ["stem", "product"])
            .select(*group_cols, "class")
            .distinct()
        )
        self._class_meetings = _self_join_baskets(
            scratch.table(basket_classes_df), "class"
        )
        self.class_pairs = scratch.table(
            self._class_meetings.groupBy(*_CLASS_PAIR_KEY).agg(count("*").alias("wide"))
        )

    def narrow_pairs(self) -> DataFrame:
        """Return the pairs that co-occur in a narrow basket, with their `narrow` and `wide` basket counts."""
        pairs_df = (
            self._narrow_meetings().groupBy(*_PAIR_KEY).agg(count("*").alias("narrow"))
        )
        if self.classes is None:
            return pairs_df.selectExpr("*", "0L AS wide")
        with_classes_df = self._with_classes(self._scratch.table(pairs_df))
        return (
            skew_join(with_classes_df, self.class_pairs, _CLASS_PAIR_KEY, "left")
            .select(*pairs_df.columns, "wide")
            .fillna(0)
        )

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return pairs found in at least `min_baskets` baskets. A class pair is expanded only if all its pairs qualify."""
        pairs_df = (
            self.narrow_pairs()
            .selectExpr(*_PAIR_KEY, "narrow + wide AS baskets")
            .filter(f"baskets >= {min_baskets}")
        )
        if self.classes is not None:
            expanded_df = self.class_pairs.filter(col("wide") >= min_baskets)
            for side in "ab":
                members_df = self.classes.toDF(
                    "stem", f"product_{side}", f"class_{side}"
                )
                expanded_df = skew_join(
                    members_df,
                    expanded_df,
                    ["stem", f"class_{side}"],
                    many_to_many=True,
                )
            wide_pairs_df = expanded_df.filter("product_a < product_b").select(
                *_PAIR_KEY, "wide"
            )
            pairs_df = (
                pairs_df.union(wide_pairs_df)
                .groupBy(*_PAIR_KEY)
                .agg(F.max("baskets").alias("baskets"))
            )
        return pairs_df

    def holders(self, pairs_df: DataFrame) -> DataFrame:
        """Return one row for each pair and `basket` that contains it."""
        narrow_df = skew_join(
            self._narrow_meetings(), pairs_df, _PAIR_KEY, "left_semi"
        ).select(*_PAIR_KEY, "basket")
        if self.classes is None:
            return narrow_df
        wide_df = skew_join(
            self._with_classes(pairs_df).dropna(), self._class_meetings, _CLASS_PAIR_KEY
        )
        return narrow_df.union(wide_df.select(narrow_df.columns))

    def _narrow_meetings(self) -> DataFrame:
        return _self_join_baskets(self.narrow, "product").filter(
            "product_a < product_b"
        )

    def _with_classes(self, pairs_df: DataFrame) -> DataFrame:
        with_classes_df = pairs_df
        for side in "ab":
            members_df = self.classes.toDF("stem", f"product_{side}", f"class_{side}")
            with_classes_df = skew_join(
                with_classes_df,
                members_df,
                ["stem", f"product_{side}"],
                "left",
                keys_like=pairs_df,
            )
        return self._scratch.table(with_classes_df)


def compute_pair_affinity(
    facts_df: DataFrame, min_baskets: int = 2, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_baskets` baskets, with their `lift`."""
    with ScratchSpace(facts_df.sparkSession) as scratch:
        items_df = scratch.table(_get_basket_items(facts_df))
        support_df, frequent_items_df = _find_frequent_products(
            scratch, items_df, min_baskets
        )
        pairs_df = scratch.table(
            _Baskets(scratch, frequent_items_df, wide)
            .frequent_pairs(min_baskets)
            .drop("stem")
        )
        support_lookups = {
            f"product_{side}": support_df.toDF(f"product_{side}", f"own_{side}")
            for side in "ab"
        }
        lift = (
            col("baskets")
            / col("own_a")
            / col("own_b")
            * items_df.agg(count_distinct("basket")).scalar()
        )
        return scratch.result(
            join_lookup_tables(pairs_df, support_lookups).select(
                *pairs_df.columns, lift.alias("lift")
            )
        )


def find_frequent_itemsets(
    facts_df: DataFrame, min_baskets: int = 5, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return every itemset of two or more products that occurs in at least `min_baskets` baskets.

    Itemsets grow by one product per iteration. Within a basket, two frequent itemsets that differ only in their
    last product are merged into a candidate, so a basket is pruned as soon as it contains no frequent itemset.
    """
    with ScratchSpace(facts_df.sparkSession) as scratch:
        levels, items_df = (
            [],
            _find_frequent_products(
                scratch, scratch.table(_get_basket_items(facts_df)), min_baskets
            )[1],
        )
        while True:
            with ScratchSpace(facts_df.sparkSession) as level_scratch:
                baskets = _Baskets(level_scratch, items_df, wide)
                levels.append(scratch.table(baskets.frequent_pairs(min_baskets)))
                if levels[-1].isEmpty():
                    break
                next_level_exprs = (
                    "array_append(stem, product_a) AS stem",
                    "basket",
                    "product_b AS product",
                )
                previous_df, items_df = items_df, scratch.table(
                    baskets.holders(levels[-1]).selectExpr(*next_level_exprs)
                )
            scratch.release(previous_df)
        ids_expr = "array_join(cast(concat(stem, array(product_a, product_b)) AS array<string>), ',') AS product_ids"
        return scratch.result(
            union_all(levels).selectExpr(
                ids_expr, "size(stem) + 2 AS set_size", "baskets"
            )
        )


def compute_product_pagerank(
    facts_df: DataFrame, wide: int = WIDE_BASKET_THRESHOLD, tolerance: float = 1e-8
) -> DataFrame:
    """Return each connected product's degree (`neighbours`) and PageRank, weighting edges by shared basket count.

    `tolerance` determines the number of iterations over the edges, about five per digit of precision.
    """
    with ScratchSpace(facts_df.sparkSession) as scratch:
        baskets = _Baskets(scratch, scratch.table(_get_basket_items(facts_df)), wide)
        bidirectional_expr = (
            "stack(2, product_a, product_b, product_b, product_a) AS (node, other)"
        )
        edges_df = scratch.table(
            baskets.narrow_pairs().selectExpr(
                bidirectional_expr, "narrow AS weight", "wide"
            )
        )
        neighbours_df, cliques_df = (
            edges_df.filter("wide = 0").selectExpr("node", "1L AS neighbours"),
            None,
        )
        if baskets.classes is not None:
            cliques_df = baskets.wide.selectExpr("basket AS clique", "product AS node")
            neighbours_df = neighbours_df.union(_count_wide_basket_neighbours(baskets))
        degrees_df = neighbours_df.groupBy("node").agg(
            F.sum("neighbours").alias("neighbours")
        )
        scores_df = pagerank(edges_df, cliques_df, tolerance=tolerance)
        return scratch.result(
            degrees_df.join(scores_df, "node").withColumnRenamed("node", "product_id")
        )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product pairs that co-occur in at least two baskets in the stored facts."""
    return compute_pair_affinity(read_stored(spark, data_dir, FACT))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: itemsets that occur in at least five baskets in the stored facts."""
    return find_frequent_itemsets(read_stored(spark, data_dir, FACT))


def product_basket_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph."""
    return compute_product_pagerank(read_stored(spark, data_dir, FACT))


def _get_basket_items(facts_df: DataFrame) -> DataFrame:
    distinct_df = facts_df.select(*BASKET_KEY, "product_id").dropna().distinct()
    basket_expr = f"concat_ws('/', {', '.join(f'string({name})' for name in BASKET_KEY)}) AS basket"
    return distinct_df.selectExpr(
        "cast(array() AS array<bigint>) AS stem", basket_expr, "product_id AS product"
    )


def _find_frequent_products(
    scratch: ScratchSpace, items_df: DataFrame, min_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the support `count` of each product in at least `min_baskets` baskets, and those products' items."""
    support_df = scratch.table(
        items_df.groupBy("product").count().filter(col("count") >= min_baskets)
    )
    return support_df, scratch.table(
        skew_join(items_df, support_df, ["product"], "left_semi")
    )


def _self_join_baskets(df: DataFrame, col_name: str) -> DataFrame:
    left_df, right_df = (
        df.selectExpr("stem", "basket", f"{col_name} AS {col_name}_{side}")
        for side in "ab"
    )
    return skew_join(left_df, right_df, ["stem", "basket"], many_to_many=True)


def _count_wide_basket_neighbours(baskets: _Baskets) -> DataFrame:
    """Count the other products sharing a wide basket with each product, by summing co-occurring class sizes."""
    class_sizes_df = baskets.classes.groupBy(col("class").alias("class_b")).count()
    by_class = skew_join(baskets.class_pairs, class_sizes_df, ["class_b"]).groupBy(
        col("class_a").alias("class")
    )
    degrees_df = by_class.agg(expr("sum(count) - 1 AS neighbours"))
    return skew_join(baskets.classes, degrees_df, ["class"]).select(
        "product", "neighbours"
    )
