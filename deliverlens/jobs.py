"""Entry points: one function per report, reading the tables under a folder.

Each job takes a ``SparkSession`` and the folder that holds the input
tables (``delivery_orders``, ``user_actions``, ``courier_actions``,
``products``, ``vat_reduced``, ``cost_rates``, ``campaign_users``,
``campaign_budgets``, ``order_details``) and returns the report as a lazy DataFrame with
the report's default parameters.  Nothing runs until the caller writes
or collects the result, e.g. with ``deliverlens.sources.write_table`` or
``deliverlens.plans.runner.run_all_reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deliverlens.operators import activity, campaigns as campaign_ops, costs, durations, orders
from deliverlens.plans import (
    approximate,
    audience,
    baskets,
    campaigns,
    catalogue,
    channels,
    cohorts,
    difference,
    operations,
    profit,
    quality,
    revenue,
    summary,
    visits,
)
from deliverlens.sources.schemas import SCHEMAS
from deliverlens.sources.sinks import scratch_dir, work_dir
from deliverlens.sources.tables import load_tables, table_path


# Revenue and unit economics ------------------------------------------------


def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.daily_revenue(t.delivery_orders, t.products, t.user_actions)


def daily_unit_economics(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.daily_unit_economics(t.delivery_orders, t.products, t.user_actions)


def running_unit_economics(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.running_unit_economics(t.delivery_orders, t.products, t.user_actions)


def weekday_unit_economics(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.weekday_unit_economics(t.delivery_orders, t.products, t.user_actions)


def new_user_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.new_user_revenue(t.delivery_orders, t.products, t.user_actions)


def late_cancellation_impact(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.late_cancellation_impact(t.delivery_orders, t.products, t.user_actions)


def product_repeat_rate(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.product_repeat_rate(t.delivery_orders, t.products, t.user_actions)


def product_revenue_share(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.product_revenue_share(t.delivery_orders, t.products, t.user_actions)


def revenue_variant_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.revenue_variant_reconciliation(t.delivery_orders, t.products, t.user_actions)


def product_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.product_revenue(t.delivery_orders, t.products, t.user_actions)


def product_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return revenue.product_daily_sales(t.delivery_orders, t.products, t.user_actions)


# Profit ---------------------------------------------------------------------


def daily_profit(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return profit.daily_profit(
        t.delivery_orders, t.products, t.user_actions, t.courier_actions, t.vat_reduced, t.cost_rates
    )


def daily_operating_costs(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return profit.daily_operating_costs(t.delivery_orders, t.user_actions, t.courier_actions, t.cost_rates)


def item_vat(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return costs.item_vat(t.delivery_orders, t.products, t.vat_reduced)


def courier_bonus_payroll(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return profit.courier_bonus_payroll(t.courier_actions, t.cost_rates)


# Audience -------------------------------------------------------------------


def audience_growth(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audience.audience_growth(t.user_actions, t.courier_actions)


def active_audience_share(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audience.active_audience_share(t.user_actions, t.courier_actions)


def order_frequency_share(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audience.order_frequency_share(t.user_actions)


def first_order_share(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audience.first_order_share(t.user_actions)


def repeat_order_interval(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audience.repeat_order_interval(t.user_actions)


def user_order_summary(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return audience.user_order_summary(t.delivery_orders, t.products, t.user_actions)


def user_first_seen(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return activity.user_first_seen(t.user_actions)


def courier_first_seen(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return activity.courier_first_seen(t.courier_actions)


def daily_user_activity(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return activity.daily_user_activity(t.user_actions)


def daily_active_couriers(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return activity.daily_active_couriers(t.courier_actions, t.user_actions)


def cumulative_audience(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return activity.cumulative_audience(t.user_actions, t.courier_actions)


# Orders ---------------------------------------------------------------------


def valid_orders(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return orders.valid_orders(t.delivery_orders, t.user_actions)


def order_status(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return orders.order_status(t.delivery_orders, t.user_actions, t.courier_actions)


def order_items(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return orders.order_items(t.delivery_orders, t.products)


def order_totals(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return orders.order_totals(t.delivery_orders, t.products)


# Operations -----------------------------------------------------------------


def courier_load(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.courier_load(t.delivery_orders, t.user_actions, t.courier_actions)


def delivery_time(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.delivery_time(t.courier_actions, t.user_actions)


def hourly_load_delivered(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.hourly_load_delivered(t.delivery_orders, t.user_actions, t.courier_actions)


def hourly_load_uncancelled(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.hourly_load_uncancelled(t.delivery_orders, t.user_actions)


def order_funnel(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.order_funnel(t.delivery_orders, t.user_actions, t.courier_actions)


def courier_shift_utilisation(spark: SparkSession, path: str) -> DataFrame:
    return operations.courier_shift_utilisation(load_tables(spark, path).courier_actions)


def hourly_order_value(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.hourly_order_value(t.delivery_orders, t.products, t.user_actions)


def courier_idle_gaps(spark: SparkSession, path: str) -> DataFrame:
    return operations.courier_idle_gaps(load_tables(spark, path).courier_actions)


def courier_retention(spark: SparkSession, path: str) -> DataFrame:
    return operations.courier_retention(load_tables(spark, path).courier_actions)


def weekday_hour_load(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.weekday_hour_load(t.delivery_orders, t.user_actions)


def courier_daily_stats(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.courier_daily_stats(t.courier_actions)


def basket_size_distribution(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.basket_size_distribution(t.delivery_orders, t.user_actions)


def cancellation_delay_profile(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.cancellation_delay_profile(t.delivery_orders, t.user_actions)


def order_delivery_duration(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return durations.order_delivery_duration(t.courier_actions).drop("micros")


# Cohorts --------------------------------------------------------------------


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return cohorts.cohort_retention(t.user_actions)


def cohort_activity(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return cohorts.cohort_activity_report(t.user_actions)


def cohort_cumulative_arppu(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return cohorts.cohort_cumulative_arppu(t.delivery_orders, t.products, t.user_actions)


# Campaigns ------------------------------------------------------------------


def campaign_members(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return campaign_ops.campaign_members(t.campaign_users, t.user_actions)


def campaign_cac(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return campaigns.campaign_cac(t.user_actions, t.campaign_users, t.campaign_budgets)


def campaign_roi(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return campaigns.campaign_roi(t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets)


def campaign_average_check(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return campaigns.campaign_average_check(t.delivery_orders, t.products, t.user_actions, t.campaign_users)


def campaign_retention(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return campaigns.campaign_retention(t.user_actions, t.campaign_users)


def campaign_cohort_ltv(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return campaigns.campaign_cohort_ltv(t.delivery_orders, t.products, t.user_actions, t.campaign_users)


def campaign_payback(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return campaigns.campaign_payback(
        t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets
    )


def campaign_payback_day(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return campaigns.campaign_payback_day(
        t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets
    )


def campaign_summary(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return campaigns.campaign_summary(
        t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets
    )


def reorder_survival(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return visits.reorder_survival(t.user_actions, t.campaign_users)


def shopping_sessions(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return visits.shopping_sessions(t.user_actions)


# Channels, zones and accounts --------------------------------------------------


def revenue_by_channel(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return channels.revenue_by_channel(t.delivery_orders, t.products, t.user_actions, t.order_details)


def zone_delivery_load(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return channels.zone_delivery_load(t.courier_actions, t.user_actions, t.order_details)


def linked_accounts(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return channels.linked_accounts(t.user_actions, t.order_details)


# Quality and summaries ------------------------------------------------------


def input_contract_check(spark: SparkSession, path: str) -> DataFrame:
    """Rows breaking each input rule; the rows themselves go to a quarantine folder.

    Fails if an id or a time is NULL.
    """
    return quality.check_inputs(load_tables(spark, path), scratch_dir(spark, "quarantine"))


def event_duplicates(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return quality.event_duplicates(t.user_actions, t.courier_actions)


def daily_kpi_summary(spark: SparkSession, path: str) -> DataFrame:
    """Write the dashboard summary into a fresh folder and return the written table."""

    return summary.write_daily_kpi_summary(load_tables(spark, path), scratch_dir(spark, "daily-kpi-summary"))


# Approximate figures --------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return approximate.approx_daily_active_users(t.user_actions)


def approx_delivery_minutes_quantiles(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return approximate.approx_delivery_minutes_quantiles(t.courier_actions, t.user_actions)


def approx_order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return approximate.approx_order_value_quantiles(t.delivery_orders, t.products, t.user_actions)


def approx_top_products(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return approximate.approx_top_products(t.delivery_orders, t.user_actions)


def approx_campaign_reach(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return approximate.approx_campaign_reach(t.user_actions, t.campaign_users)


# Catalogue, baskets and contribution -----------------------------------------


def order_reorder_interval_by_product(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return catalogue.order_reorder_interval_by_product(t.delivery_orders, t.user_actions)


def products_bought_together(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return catalogue.products_bought_together(t.delivery_orders, t.user_actions)


def catalogue_product_groups(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return catalogue.catalogue_product_groups(t.products, t.vat_reduced)


def order_contribution(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return profit.order_contribution(t.delivery_orders, t.products, t.user_actions, t.courier_actions, t.vat_reduced, t.cost_rates)


def basket_rules(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return baskets.basket_rules(t.delivery_orders, t.user_actions)


def sales_change_points(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return baskets.sales_change_points(t.delivery_orders, t.user_actions)


def courier_order_minutes_by_hour(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.courier_order_minutes_by_hour(t.courier_actions, t.user_actions)


def courier_state_at_order(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return operations.courier_state_at_order(t.delivery_orders, t.courier_actions)


def campaign_difference_test(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return difference.campaign_difference_test(t.delivery_orders, t.user_actions, t.products, t.campaign_users)


def campaign_incremental_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return campaigns.campaign_incremental_revenue(t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets)


# Streaming ------------------------------------------------------------------
# Each streaming job consumes what is new in the logs under ``path`` with an
# available-now trigger and returns the result.  Its checkpoint and tables
# stay in one folder per input under ``spark.checkpoint.dir``, so the next
# call continues from there.


def _stream_dir(spark: SparkSession, path: str, name: str, *tables: str) -> str:
    return work_dir(spark, name, [table_path(path, t) for t in tables], growing=True)


def streaming_order_status_upsert(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.streaming.order_status import streaming_order_status_upsert as run

    return run(spark, path, _stream_dir(spark, path, "order-status", "user_actions", "courier_actions"))


def streaming_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.streaming.revenue import streaming_daily_revenue as run

    return run(spark, path, _stream_dir(spark, path, "streamed-revenue", "user_actions", "delivery_orders", "products"))


def streaming_hourly_orders(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.streaming.audience import streaming_hourly_orders as run

    return run(spark, path, _stream_dir(spark, path, "hourly-orders", "user_actions"))


def streaming_new_users(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.streaming.audience import streaming_new_users as run

    return run(spark, path, _stream_dir(spark, path, "new-users", "user_actions"))


def streaming_active_couriers(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.streaming.operations import streaming_active_couriers as run

    return run(spark, path, _stream_dir(spark, path, "active-couriers", "courier_actions"))


def streaming_delivery_time(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.streaming.operations import streaming_delivery_time as run

    return run(spark, path, _stream_dir(spark, path, "streamed-delivery-time", "courier_actions", "user_actions"))


def clean_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Each event of both logs once; bad rows go to a quarantine table beside the clean one."""
    from deliverlens.streaming.clean_events import clean_event_log as run

    return run(spark, path, _stream_dir(spark, path, "clean-events", "user_actions", "courier_actions", "delivery_orders"))


def reach_any_period(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct active users of every range of dates, from saved daily summaries."""
    from deliverlens.streaming.reach import reach_any_period as run

    return run(spark, path, _stream_dir(spark, path, "daily-users", "user_actions"))


def incremental_daily_profit(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.streaming.incremental import incremental_daily_profit as run

    return run(spark, path, _stream_dir(spark, path, "incremental-profit", "delivery_orders", "products", "user_actions", "courier_actions", "vat_reduced", "cost_rates"))


def run_all_reports(spark: SparkSession, path: str) -> DataFrame:
    """Write every batch report for ``path`` and return the manifest.

    A call after a stop writes only what is missing; once an input file has
    changed, all reports are written anew.
    """
    from deliverlens.plans.runner import run_all_reports as run

    return run(spark, path, work_dir(spark, "reports", [table_path(path, t) for t in SCHEMAS]))


# Models ---------------------------------------------------------------------
# Fitted pipelines and their held-out metrics are saved in a fresh folder
# under the session's checkpoint folder.


def cancellation_risk_model(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.plans.models import cancellation_risk_model as fit

    t = load_tables(spark, path)
    return fit(t.delivery_orders, t.products, t.user_actions, scratch_dir(spark, "cancellation-risk"))


def delivery_time_model(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.plans.models import delivery_time_model as fit

    t = load_tables(spark, path)
    return fit(t.courier_actions, t.delivery_orders, t.products, scratch_dir(spark, "delivery-time"))


def user_churn_model(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.plans.models import user_churn_model as fit

    t = load_tables(spark, path)
    return fit(t.user_actions, t.delivery_orders, t.products, model_path=scratch_dir(spark, "user-churn"))


def daily_revenue_forecast(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.plans.models import daily_revenue_forecast as forecast

    t = load_tables(spark, path)
    return forecast(revenue.daily_revenue(t.delivery_orders, t.products, t.user_actions).select("date", "revenue"))


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.plans.lifetime import customer_lifetime_value as expect

    t = load_tables(spark, path)
    return expect(t.delivery_orders, t.user_actions, t.products)


def product_demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.plans.demand import product_demand_forecast as forecast

    t = load_tables(spark, path)
    return forecast(t.delivery_orders, t.user_actions)


def product_recommendations(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.plans.recommendations import product_recommendations as recommend

    t = load_tables(spark, path)
    return recommend(t.delivery_orders, t.user_actions, t.products, model_path=scratch_dir(spark, "recommendations"))


def user_segments(spark: SparkSession, path: str) -> DataFrame:
    from deliverlens.plans.models import user_segments as segment

    t = load_tables(spark, path)
    return segment(t.user_actions, t.delivery_orders, t.products)
