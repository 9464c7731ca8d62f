"""Write every batch report to an output folder, resuming after a stop.

The input tables are loaded once (one file listing per table) and each
report is written as its own Parquet table under ``<out>/<report>``.
After a report's write commits, a one-row manifest entry is written
under ``<out>/_manifest/<report>``; a rerun skips every report that has
an entry, so a stopped run continues where it left off and a finished
run is not repeated.  Writes replace any partial output of the report.
Several reports are written at a time, so that the last tasks and the
planning of one leave no core idle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from deliverlens.operators import activity, campaigns as campaign_ops, costs, durations, orders
from deliverlens.plans import approximate, audience, campaigns, catalogue, cohorts, models, operations, profit, quality, revenue, summary
from deliverlens.sources.sinks import write_table
from deliverlens.sources.tables import Tables, load_tables
from deliverlens.streaming.sources import read_parquet_or_none

#: Reports written at a time.
AT_ONCE = 4

MANIFEST = "report string, rows long, finished_at timestamp"


def _reports() -> dict[str, Callable[[Tables], DataFrame]]:
    return {
        "daily_revenue": lambda t: revenue.daily_revenue(t.delivery_orders, t.products, t.user_actions),
        "daily_unit_economics": lambda t: revenue.daily_unit_economics(t.delivery_orders, t.products, t.user_actions),
        "running_unit_economics": lambda t: revenue.running_unit_economics(
            t.delivery_orders, t.products, t.user_actions
        ),
        "weekday_unit_economics": lambda t: revenue.weekday_unit_economics(
            t.delivery_orders, t.products, t.user_actions
        ),
        "new_user_revenue": lambda t: revenue.new_user_revenue(t.delivery_orders, t.products, t.user_actions),
        "product_repeat_rate": lambda t: revenue.product_repeat_rate(t.delivery_orders, t.products, t.user_actions),
        "late_cancellation_impact": lambda t: revenue.late_cancellation_impact(
            t.delivery_orders, t.products, t.user_actions
        ),
        "product_revenue_share": lambda t: revenue.product_revenue_share(t.delivery_orders, t.products, t.user_actions),
        "revenue_variant_reconciliation": lambda t: revenue.revenue_variant_reconciliation(
            t.delivery_orders, t.products, t.user_actions
        ),
        "product_revenue": lambda t: revenue.product_revenue(t.delivery_orders, t.products, t.user_actions),
        "product_daily_sales": lambda t: revenue.product_daily_sales(t.delivery_orders, t.products, t.user_actions),
        "daily_profit": lambda t: profit.daily_profit(
            t.delivery_orders, t.products, t.user_actions, t.courier_actions, t.vat_reduced, t.cost_rates
        ),
        "daily_operating_costs": lambda t: profit.daily_operating_costs(
            t.delivery_orders, t.user_actions, t.courier_actions, t.cost_rates
        ),
        "item_vat": lambda t: costs.item_vat(t.delivery_orders, t.products, t.vat_reduced),
        "courier_bonus_payroll": lambda t: profit.courier_bonus_payroll(t.courier_actions, t.cost_rates),
        "audience_growth": lambda t: audience.audience_growth(t.user_actions, t.courier_actions),
        "active_audience_share": lambda t: audience.active_audience_share(t.user_actions, t.courier_actions),
        "order_frequency_share": lambda t: audience.order_frequency_share(t.user_actions),
        "first_order_share": lambda t: audience.first_order_share(t.user_actions),
        "repeat_order_interval": lambda t: audience.repeat_order_interval(t.user_actions),
        "user_order_summary": lambda t: audience.user_order_summary(t.delivery_orders, t.products, t.user_actions),
        "user_first_seen": lambda t: activity.user_first_seen(t.user_actions),
        "courier_first_seen": lambda t: activity.courier_first_seen(t.courier_actions),
        "daily_user_activity": lambda t: activity.daily_user_activity(t.user_actions),
        "daily_active_couriers": lambda t: activity.daily_active_couriers(t.courier_actions, t.user_actions),
        "cumulative_audience": lambda t: activity.cumulative_audience(t.user_actions, t.courier_actions),
        "valid_orders": lambda t: orders.valid_orders(t.delivery_orders, t.user_actions),
        "order_status": lambda t: orders.order_status(t.delivery_orders, t.user_actions, t.courier_actions),
        "order_items": lambda t: orders.order_items(t.delivery_orders, t.products),
        "order_totals": lambda t: orders.order_totals(t.delivery_orders, t.products),
        "courier_load": lambda t: operations.courier_load(t.delivery_orders, t.user_actions, t.courier_actions),
        "delivery_time": lambda t: operations.delivery_time(t.courier_actions, t.user_actions),
        "hourly_load_delivered": lambda t: operations.hourly_load_delivered(
            t.delivery_orders, t.user_actions, t.courier_actions
        ),
        "hourly_load_uncancelled": lambda t: operations.hourly_load_uncancelled(t.delivery_orders, t.user_actions),
        "courier_shift_utilisation": lambda t: operations.courier_shift_utilisation(t.courier_actions),
        "hourly_order_value": lambda t: operations.hourly_order_value(t.delivery_orders, t.products, t.user_actions),
        "courier_idle_gaps": lambda t: operations.courier_idle_gaps(t.courier_actions),
        "courier_retention": lambda t: operations.courier_retention(t.courier_actions),
        "order_funnel": lambda t: operations.order_funnel(t.delivery_orders, t.user_actions, t.courier_actions),
        "weekday_hour_load": lambda t: operations.weekday_hour_load(t.delivery_orders, t.user_actions),
        "courier_daily_stats": lambda t: operations.courier_daily_stats(t.courier_actions),
        "basket_size_distribution": lambda t: operations.basket_size_distribution(t.delivery_orders, t.user_actions),
        "cancellation_delay_profile": lambda t: operations.cancellation_delay_profile(
            t.delivery_orders, t.user_actions
        ),
        "order_delivery_duration": lambda t: durations.order_delivery_duration(t.courier_actions).drop("micros"),
        "cohort_retention": lambda t: cohorts.cohort_retention(t.user_actions),
        "cohort_activity": lambda t: cohorts.cohort_activity_report(t.user_actions),
        "cohort_cumulative_arppu": lambda t: cohorts.cohort_cumulative_arppu(
            t.delivery_orders, t.products, t.user_actions
        ),
        "campaign_members": lambda t: campaign_ops.campaign_members(t.campaign_users, t.user_actions),
        "campaign_cac": lambda t: campaigns.campaign_cac(t.user_actions, t.campaign_users, t.campaign_budgets),
        "campaign_roi": lambda t: campaigns.campaign_roi(
            t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets
        ),
        "campaign_average_check": lambda t: campaigns.campaign_average_check(
            t.delivery_orders, t.products, t.user_actions, t.campaign_users
        ),
        "campaign_retention": lambda t: campaigns.campaign_retention(t.user_actions, t.campaign_users),
        "campaign_cohort_ltv": lambda t: campaigns.campaign_cohort_ltv(
            t.delivery_orders, t.products, t.user_actions, t.campaign_users
        ),
        "campaign_payback": lambda t: campaigns.campaign_payback(
            t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets
        ),
        "campaign_payback_day": lambda t: campaigns.campaign_payback_day(
            t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets
        ),
        "campaign_summary": lambda t: campaigns.campaign_summary(
            t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets
        ),
        "input_contract_check": quality.input_contract_check,
        "event_duplicates": lambda t: quality.event_duplicates(t.user_actions, t.courier_actions),
        "daily_kpi_summary": summary.daily_kpi_summary,
        "approx_daily_active_users": lambda t: approximate.approx_daily_active_users(t.user_actions),
        "approx_delivery_minutes_quantiles": lambda t: approximate.approx_delivery_minutes_quantiles(
            t.courier_actions, t.user_actions
        ),
        "approx_order_value_quantiles": lambda t: approximate.approx_order_value_quantiles(
            t.delivery_orders, t.products, t.user_actions
        ),
        "approx_top_products": lambda t: approximate.approx_top_products(t.delivery_orders, t.user_actions),
        "approx_campaign_reach": lambda t: approximate.approx_campaign_reach(t.user_actions, t.campaign_users),
        "order_reorder_interval_by_product": lambda t: catalogue.order_reorder_interval_by_product(
            t.delivery_orders, t.user_actions
        ),
        "products_bought_together": lambda t: catalogue.products_bought_together(t.delivery_orders, t.user_actions),
        "catalogue_product_groups": lambda t: catalogue.catalogue_product_groups(t.products, t.vat_reduced),
        "order_contribution": lambda t: profit.order_contribution(
            t.delivery_orders, t.products, t.user_actions, t.courier_actions, t.vat_reduced, t.cost_rates
        ),
        "courier_order_minutes_by_hour": lambda t: operations.courier_order_minutes_by_hour(
            t.courier_actions, t.user_actions
        ),
        "campaign_incremental_revenue": lambda t: campaigns.campaign_incremental_revenue(
            t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets
        ),
        "cancellation_risk_model": lambda t: models.cancellation_risk_model(
            t.delivery_orders, t.products, t.user_actions
        ),
        "delivery_time_model": lambda t: models.delivery_time_model(t.courier_actions, t.delivery_orders, t.products),
        "user_churn_model": lambda t: models.user_churn_model(t.user_actions, t.delivery_orders, t.products),
        "daily_revenue_forecast": lambda t: models.daily_revenue_forecast(
            revenue.daily_revenue(t.delivery_orders, t.products, t.user_actions).select("date", "revenue")
        ),
        "user_segments": lambda t: models.user_segments(t.user_actions, t.delivery_orders, t.products),
    }


REPORTS = _reports()


def finished(spark: SparkSession, out: str) -> DataFrame:
    """Manifest of the reports written under ``out`` so far."""
    m = read_parquet_or_none(spark, f"{out}/_manifest")
    return spark.createDataFrame([], MANIFEST) if m is None else m.select("report", "rows", "finished_at")


def run_all_reports(
    spark: SparkSession, folder: str, out: str, names: list[str] | None = None
) -> DataFrame:
    """Write the reports (all by default) for the tables under ``folder`` to ``out``.

    Returns the manifest: one row per written report with its row count.
    """
    t = load_tables(spark, folder)
    done = {r[0] for r in finished(spark, out).select("report").collect()}

    def write(name: str) -> None:
        target = f"{out}/{name}"
        write_table(REPORTS[name](t), target)
        rows = spark.read.parquet(target).count()
        entry = spark.createDataFrame(
            [(name, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], MANIFEST
        )
        entry.drop("report").write.mode("overwrite").parquet(f"{out}/_manifest/report={name}")

    missing = [name for name in dict.fromkeys(names or REPORTS) if name not in done]
    with ThreadPoolExecutor(AT_ONCE) as pool:
        # Each call is wrapped anew: it carries a copy of the caller's job group and pool.
        running = [pool.submit(inheritable_thread_target(spark)(write), name) for name in missing]
    for report in running:
        report.result()
    return finished(spark, out).orderBy("report")


