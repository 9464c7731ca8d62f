"""The permutation test against all deals of small groups, and against dealing the tables' members directly."""

import re
from itertools import combinations, product

import numpy as np
import pytest

from deliverlens import jobs
from deliverlens.plans.difference import AT_ONCE, DEALS, chance_of_gap


@pytest.mark.parametrize("a, b", [([1.0, 5.0, 9.0], [2.0, 2.0, 3.0, 30.0]), ([0.0, 0.0], [0.0]), ([10.0] * 5, [1.0] * 5), ([4.0, 8.0, 8.0, 9.0], [1.0, 2.0, 8.0])])
def test_chance_equals_that_over_all_deals(a, b):
    everyone = a + b
    gap = lambda first: abs(sum(first) / len(a) - (sum(everyone) - sum(first)) / len(b))
    deals = [gap([everyone[i] for i in chosen]) for chosen in combinations(range(len(everyone)), len(a))]
    exact = sum(d >= gap(a) - 1e-9 for d in deals) / len(deals)
    amounts = np.unique(everyone)
    count = lambda group: np.array([group.count(x) for x in amounts])
    assert chance_of_gap(amounts, count(a), count(b)) == pytest.approx(exact, abs=0.02)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_campaigns_of_the_tables(spark, data_root, size):
    folder = str(data_root / size)
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").toPandas()
    log, campaigns, price = read("user_actions"), read("campaign_users").drop_duplicates(), read("products").set_index("product_id").price.dropna().astype(float)
    value = {r.order_id: sum(price.get(p, 0.0) for p in r.product_ids if p is not None) for r in read("delivery_orders").itertuples() if r.product_ids is not None}
    kept = log[(log.action == "create_order") & ~log.order_id.isin(log[log.action == "cancel_order"].order_id)][["user_id", "order_id"]].drop_duplicates()
    spend = kept.order_id.map(value).fillna(0.0).groupby(kept.user_id).sum()
    alone = campaigns[~campaigns.user_id.duplicated(keep=False) & campaigns.user_id.isin(log.user_id)]
    groups = {c: spend.reindex(g.user_id).fillna(0.0).to_numpy() for c, g in alone.groupby("ads_campaign")}
    found = {(r.campaign_a, r.campaign_b): r for r in jobs.campaign_difference_test(spark, folder).collect()}
    assert set(found) == {(a, b) for a, b in product(groups, groups) if a < b} and found
    rng = np.random.default_rng(9)
    for (a, b), r in found.items():
        everyone, n = np.concatenate([groups[a], groups[b]]), len(groups[a])
        assert (r.members_a, r.members_b) == (n, len(groups[b]))
        assert (r.mean_a, r.mean_b) == (pytest.approx(groups[a].mean()), pytest.approx(groups[b].mean()))
        dealt = np.array([everyone[rng.permutation(len(everyone))[:n]].sum() for _ in range(10_000)])
        gaps = np.abs(dealt / n - (everyone.sum() - dealt) / len(groups[b]))
        assert r.p_value == pytest.approx((gaps >= abs(r.mean_a - r.mean_b) - 1e-9).mean(), abs=0.02)


def test_deals_of_one_pair_are_shared_out_to_tasks(spark, sf001, capsys):
    jobs.campaign_difference_test(spark, sf001).explain()
    plan = capsys.readouterr().out
    dealing = plan[plan.index("FlatMapGroupsInPandas") :]
    tasks = re.search(r"Exchange hashpartitioning\(campaign_a#\d+, campaign_b#\d+, seed#\d+, (\d+)\)", dealing)
    assert int(tasks[1]) >= DEALS // AT_ONCE
