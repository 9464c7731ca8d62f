"""Whether the members of one campaign really spend more than those of another."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.operators.campaigns import members
from deliverlens.operators.orders import order_totals, valid_creations
from deliverlens.sources.tables import SHUFFLE_PARTITIONS

#: Times the members of two campaigns are dealt anew; the standard error of a p-value is 0.005 at most.
DEALS, AT_ONCE = 10_000, 250
#: Significant digits of an amount in the deals.
DIGITS = 4

RESULT = "campaign_a string, campaign_b string, p_value double"


def chance_of_gap(amounts: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, seed: int = 1, deals: int = DEALS) -> float:
    """Share of ``deals`` random deals of all members into groups of the same sizes whose means differ at least as much.

    ``in_a`` and ``in_b`` count the members with each of the ``amounts``.
    """
    a, b, total = in_a.sum(), in_b.sum(), float((in_a + in_b) @ amounts)
    gap = lambda sums: np.abs(sums / a - (total - sums) / b)
    seen = gap(in_a @ amounts) * (1 - 1e-9)
    rng, reached = np.random.default_rng(seed), 0
    for _ in range(deals // AT_ONCE):
        dealt = rng.multivariate_hypergeometric(in_a + in_b, a, AT_ONCE, method="marginals")
        reached += int((gap(dealt @ amounts) >= seen).sum())
    return reached / deals


def campaign_difference_test(delivery_orders: DataFrame, user_actions: DataFrame, products: DataFrame, campaign_users: DataFrame) -> DataFrame:
    """For each two campaigns, their members' mean spend and the chance of such a gap if the campaign made no difference.

    Members of several campaigns are left out; those who bought nothing spend
    0.  The permutation test runs on how many members spent each amount, to
    four significant digits, so its size doesn't grow with the campaigns.
    """
    single = members(campaign_users).groupBy("user_id").agg(F.min("ads_campaign").alias("campaign"), F.count(F.lit(1)).alias("n")).filter("n = 1")
    known = single.join(user_actions.select("user_id").distinct(), "user_id").select("user_id", "campaign")
    orders = valid_creations(user_actions).select("user_id", "order_id").distinct().join(order_totals(delivery_orders, products), "order_id")
    spend = orders.groupBy("user_id").agg(F.sum("order_value").alias("spend"))
    spent = known.join(spend, "user_id", "left").select("campaign", F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend"))
    means = spent.groupBy("campaign").agg(F.count(F.lit(1)).alias("members"), (F.sum("spend").cast("double") / F.count(F.lit(1))).alias("mean"))

    amount = F.col("spend").cast("double")
    step = F.pow(F.lit(10.0), F.floor(F.log10(F.greatest(amount, F.lit(0.01)))) - (DIGITS - 1))
    counts = spent.select("campaign", (F.round(amount / step) * step).alias("amount")).groupBy("campaign", "amount").agg(F.count(F.lit(1)).alias("n"))
    # Campaigns are few; each one's counts go to its pairs with every other.
    names = [r.campaign for r in means.select("campaign").collect()]
    others = F.array(*map(F.lit, names)).cast("array<string>")
    other = counts.select("campaign", "amount", "n", F.explode(F.array_except(others, F.array("campaign"))).alias("other"))
    first = F.col("campaign") < F.col("other")
    pairs = other.select(
        F.least("campaign", "other").alias("campaign_a"), F.greatest("campaign", "other").alias("campaign_b"), "amount",
        F.when(first, F.col("n")).otherwise(0).alias("in_a"), F.when(first, 0).otherwise(F.col("n")).alias("in_b"),
    )

    def deal(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        *pair, seed = key
        each = rows.groupby("amount", sort=True)[["in_a", "in_b"]].sum()
        return pd.DataFrame([(*pair, chance_of_gap(each.index.to_numpy(), each.in_a.to_numpy(), each.in_b.to_numpy(), int(seed), AT_ONCE))], columns=["campaign_a", "campaign_b", "p_value"])

    # The rows are few but the deals take long, so each part of a pair's deals may get a task of its own.
    parts = DEALS // AT_ONCE
    tasks = min(SHUFFLE_PARTITIONS, parts * max(1, len(names) * (len(names) - 1) // 2))
    keys = ["campaign_a", "campaign_b", "seed"]
    dealt = pairs.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition(tasks, *keys)
    tested = dealt.groupBy(*keys).applyInPandas(deal, RESULT)
    # Rounded, because the parts may be summed in any order.
    tested = tested.groupBy("campaign_a", "campaign_b").agg(F.round(F.avg("p_value"), 6).alias("p_value"))
    side = lambda s: means.select(F.col("campaign").alias(f"campaign_{s}"), F.col("members").alias(f"members_{s}"), F.col("mean").alias(f"mean_{s}"))
    return tested.join(side("a"), "campaign_a").join(side("b"), "campaign_b").select("campaign_a", "campaign_b", "members_a", "members_b", "mean_a", "mean_b", "p_value")
