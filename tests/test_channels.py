"""Households behind shared cards, against a search through the links, and how buyers of a channel are counted."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from deliverlens import jobs
from deliverlens.plans.campaigns import campaign_incremental_revenue
from deliverlens.plans.channels import linked_accounts
from deliverlens.sources.schemas import CAMPAIGN_BUDGETS
from deliverlens.sources.tables import load_tables


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_households_equal_a_search_through_the_links(spark, data_root, size):
    t = load_tables(spark, str(data_root / size))
    card = {r.order_id: r.card_id for r in t.order_details.collect()}
    since, cards, users = {}, defaultdict(set), defaultdict(set)
    for r in t.user_actions.collect():
        since[r.user_id] = min(r.time, since.get(r.user_id, r.time))
        if r.action == "create_order" and card.get(r.order_id) is not None:
            cards[r.user_id].add(card[r.order_id])
            users[card[r.order_id]].add(r.user_id)
    household = {}
    for start in sorted(since):
        waiting = [] if start in household else [start]
        while waiting:
            user = waiting.pop()
            if user not in household:
                household[user] = start
                waiting += [other for c in cards[user] for other in users[c]]
    members = defaultdict(list)
    for user, h in household.items():
        members[h].append((since[user], user))
    expected = {(u, h, len(members[h]), len(cards[u]), min(members[h])[1] == u) for u, h in household.items()}
    found = linked_accounts(t.user_actions, t.order_details).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(since) and max(map(len, members.values())) > 2


def test_expected_revenue_is_rounded_once(spark):
    """Made-up users: a member in each of three cohorts whose outsiders spent 1/3, 1/12 and 1/12 of a cent on average."""
    log, orders, order = [], [], 0
    for cohort, outsiders in enumerate((3, 12, 12)):
        for n in range(outsiders + 1):
            order += 1
            log.append((100 * cohort + n, order, "create_order", dt.datetime(2024, 1, 1 + cohort, 12)))
            orders.append((order, dt.datetime(2024, 1, 1 + cohort, 12), [1] if n == 1 else []))
    actions = spark.createDataFrame(log, "user_id bigint, order_id bigint, action string, time timestamp_ntz")
    baskets = spark.createDataFrame(orders, "order_id bigint, creation_time timestamp_ntz, product_ids array<bigint>")
    products = spark.createDataFrame([(1, "a", Decimal("0.01"))], "product_id bigint, name string, price decimal(18,2)")
    members = spark.createDataFrame([(0, "x"), (100, "x"), (200, "x")], "user_id bigint, ads_campaign string")
    (row,) = campaign_incremental_revenue(baskets, products, actions, members, spark.createDataFrame([], CAMPAIGN_BUDGETS)).collect()
    assert (row.members, row.revenue, row.expected_revenue) == (3, 0, Decimal("0.01"))


def test_buyers_are_shuffled_once_and_not_for_every_subtotal(spark, sf0001, capsys):
    jobs.revenue_by_channel(spark, sf0001).explain()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", capsys.readouterr().out)
    assert [keys.count("#") for keys in shuffles if "user_id#" in keys] == [1]
