"""Top-down forecasting of daily sales counts per category.

A single category's daily series is too noisy to model. The chain-wide total is forecast instead, from its level,
day-of-week profile and yearly seasonality, then allocated by each category's recent share and its own seasonality.
The full history is used, with exponentially decaying weights.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    lit,
    posexplode,
    struct,
    try_divide,
)

from tillstar.model import FACT, PRODUCT
from tillstar.runtime import checkpoint_reliably
from tillstar.sources.tables import read_stored

# Use whole weeks so that dates one retail year apart fall on the same weekday.
WEEKS_PER_YEAR = 52
DAYS_PER_RETAIL_YEAR = 7 * WEEKS_PER_YEAR
LEVEL_HALF_LIFE_WEEKS = 6
SHARE_HALF_LIFE_DAYS = 182
# Pseudo-count that shrinks a category's seasonal lift towards 1 when it has few sales in that season.
PRIOR_FACT_COUNT = 200


def forecast(
    facts: DataFrame, products: DataFrame, start: date, horizon: int = 28
) -> DataFrame:
    """Return daily `forecast_facts` and `actual_facts` for `horizon` days from `start`, per previously seen category."""
    if not 0 < horizon <= DAYS_PER_RETAIL_YEAR:
        raise ValueError(f"A forecast covers 1 to {DAYS_PER_RETAIL_YEAR} days.")
    sales = facts.select(
        "product_id", datediff("sale_date", lit(start)).alias("day")
    ).filter(col("day") < horizon)
    daily_counts = checkpoint_reliably(
        sales.groupBy("product_id", "day")
        .count()
        .join(products.select("product_id", "product_category"), "product_id", "left")
        .groupBy(struct("product_category").alias("category"), "day")
        .agg(F.sum("count").alias("facts"))
    )
    history = daily_counts.filter("day < 0")
    totals = forecast_totals(
        dict(history.groupBy("day").sum("facts").collect()), horizon
    )
    grid = _estimate_category_shares(history, horizon).select(
        "*", posexplode(lit(totals.tolist())).alias("day", "total")
    )
    return grid.join(daily_counts, ["category", "day"], "left").select(
        "category.product_category",
        date_add(lit(start), "day").alias("sale_date"),
        coalesce("facts", lit(0)).alias("actual_facts"),
        (col("share") * col("total")).alias("forecast_facts"),
    )


def forecast_totals(history: dict[int, int], horizon: int) -> np.ndarray:
    """Forecast daily totals for `horizon` days from day 0, given past totals keyed by negative day offset.

    Levels are medians of weekly totals, which makes them robust to periods of replayed facts. Weeks without
    sales are treated as missing.
    """
    if not history:
        return np.zeros(horizon)
    daily_totals = np.zeros(7 * math.ceil(-min(history) / 7))
    daily_totals[list(history)] = list(history.values())
    weeks = daily_totals.reshape(-1, 7)
    totals = weeks.sum(axis=1)
    lifts = {
        age: np.median(same_weeks) / _estimate_level(totals[:week])
        for age, week in enumerate(
            range(len(totals) - WEEKS_PER_YEAR, LEVEL_HALF_LIFE_WEEKS, -WEEKS_PER_YEAR)
        )
        if totals[week - LEVEL_HALF_LIFE_WEEKS : week].all()
        and (same_weeks := totals[week:][: -(-horizon // 7)]).any()
    }
    seasonal_lift = (
        np.average(list(lifts.values()), weights=_decay_weights(list(lifts), 1))
        if lifts
        else 1
    )
    observed = np.flatnonzero(totals)
    by_weekday = _decay_weights(-observed, WEEKS_PER_YEAR) @ weeks[observed]
    return (
        _estimate_level(totals)
        * np.clip(seasonal_lift, 0.5, 2)
        * np.resize(by_weekday / by_weekday.sum(), horizon)
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2023, 12, 4)
) -> DataFrame:
    """Forecast four weeks of each category's daily sales from the stored facts before `start`."""
    return forecast(
        read_stored(spark, data_dir, FACT), read_stored(spark, data_dir, PRODUCT), start
    )


def _decay_weights(ages: np.typing.ArrayLike, half_life: float) -> np.ndarray:
    return 0.5 ** ((np.asarray(ages) - np.min(ages)) / half_life)


def _estimate_level(totals: np.ndarray) -> float:
    """Return the recency-weighted median of the non-zero weekly totals."""
    weeks = np.flatnonzero(totals)
    return np.quantile(
        totals[weeks],
        0.5,
        weights=_decay_weights(-weeks, LEVEL_HALF_LIFE_WEEKS),
        method="inverted_cdf",
    )


def _estimate_category_shares(history: DataFrame, horizon: int) -> DataFrame:
    """Estimate each category's `share` as its recent share times its lift over the same days of previous years."""

    def decayed_sum_sql(half_life: int, condition: str = "true") -> str:
        # Sum as decimals so the result does not depend on row order.
        return f"double(sum(cast(if({condition}, facts, 0) * pow(2, day / {half_life}) AS decimal(28,9))))"

    sums = {
        "recent": decayed_sum_sql(SHARE_HALF_LIFE_DAYS),
        "usual": decayed_sum_sql(DAYS_PER_RETAIL_YEAR),
        "seasonal": decayed_sum_sql(
            DAYS_PER_RETAIL_YEAR, f"pmod(day, {DAYS_PER_RETAIL_YEAR}) < {horizon}"
        ),
    }
    agg_exprs = [expr(sql).alias(name) for name, sql in sums.items()]
    overall = history.agg(*agg_exprs).first()
    expected = f"usual * {overall.seasonal / overall.usual if overall.usual else 0}D"
    lift = f"(seasonal + {PRIOR_FACT_COUNT}) / ({expected} + {PRIOR_FACT_COUNT})"
    by_category = history.groupBy("category").agg(*agg_exprs)
    weights = by_category.selectExpr(
        "category", f"cast(recent * {lift} AS decimal(28,9)) AS weight"
    )
    share = try_divide(
        col("weight").cast("double"), weights.agg(F.sum("weight")).scalar()
    )
    return weights.select("category", coalesce(share, lit(0.0)).alias("share"))
