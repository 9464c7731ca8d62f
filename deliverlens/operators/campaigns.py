"""Campaign membership and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.operators.activity import first_dates
from deliverlens.operators.orders import valid_creations


def members(campaign_users: DataFrame) -> DataFrame:
    """Distinct (user_id, ads_campaign) pairs; a user may belong to several campaigns."""
    return campaign_users.select("user_id", "ads_campaign").distinct()


def attribute_campaign(df: DataFrame, campaign_users: DataFrame) -> DataFrame:
    """Keep rows of campaign members, once per campaign, labelled with ``ads_campaign``."""
    return df.join(members(campaign_users), "user_id")


def buyers(user_actions: DataFrame, campaign_users: DataFrame) -> DataFrame:
    """(ads_campaign, buyers): distinct members with a valid creation at any time."""
    paying = valid_creations(user_actions).select("user_id").distinct()
    return (
        members(campaign_users)
        .join(paying, "user_id", "left_semi")
        .groupBy("ads_campaign")
        .agg(F.count(F.lit(1)).cast("bigint").alias("buyers"))
    )


def campaign_members(campaign_users: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Each membership with the member's first activity date and valid-order count."""
    orders = (
        valid_creations(user_actions)
        .select("user_id", "order_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("valid_orders"))
    )
    return (
        members(campaign_users)
        .join(first_dates(user_actions, "user_id"), "user_id", "left")
        .join(orders, "user_id", "left")
        .select(
            "user_id",
            "ads_campaign",
            "first_date",
            F.coalesce("valid_orders", F.lit(0)).cast("bigint").alias("valid_orders"),
        )
    )
