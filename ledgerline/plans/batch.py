"""Batch jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the Parquet tables,
reads what it needs with declared schemas, and returns a lazy DataFrame.
Parameters default to the report defaults (``as_of`` 2025-01-01, 90 days).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import DEFAULT_AS_OF, DEFAULT_DAYS
from ledgerline.operators import activity, approx, breaks, demand, development, export, funnel, history, itemsets, quality, sales
from ledgerline.operators import sellers as sellers_ops
from ledgerline.plans import feeds
from ledgerline.sources import storage, tables


def _inputs(spark: SparkSession, data_dir: str):
    return (
        tables.order_versions(spark, data_dir),
        tables.order_items(spark, data_dir),
        tables.sellers(spark, data_dir),
    )


def order_lines(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS, as_of: datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """The order-line export over the trailing period."""
    v, i, s = _inputs(spark, data_dir)
    return export.order_lines(v, i, s, days, as_of)


def kept_versions(
    spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS, as_of: datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Best version of each business order among the versions in the period."""
    return export.dedup_orders(export.within_days(tables.order_versions(spark, data_dir), days, as_of))


# --- export building blocks -------------------------------------------------


def period_filter(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Order versions dated within the trailing period (no upper bound)."""
    return export.within_days(tables.order_versions(spark, data_dir), days, as_of)


def dedup_orders(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """One version per business order in the period: delivered first, then latest."""
    return kept_versions(spark, data_dir, days, as_of)


def export_projection(spark, data_dir):
    """The export's columns over every distinct version, without period or dedup."""
    v, i, s = _inputs(spark, data_dir)
    return export.export_projection(v, i, s)


def line_margin(spark, data_dir):
    """Every order line with its margin."""
    return export.lines_with_margin(tables.order_items(spark, data_dir))


def join_items(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Kept versions joined to their lines; versions without lines keep one row."""
    kept = kept_versions(spark, data_dir, days, as_of)
    joined = export.join_items(kept, tables.order_items(spark, data_dir))
    return joined.select(
        F.col("id").alias("order_id"), "external_id", "sku", "qty", "revenue", "cost"
    )


def join_sellers(spark, data_dir):
    """Every distinct version with its seller name; unknown sellers give NULL."""
    v = tables.order_versions(spark, data_dir).distinct()
    joined = export.join_sellers(v, tables.sellers(spark, data_dir))
    return joined.select("id", "external_id", "seller_id", "seller")


def sort_export(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """The export in its published order."""
    return export.sort_export(order_lines(spark, data_dir, days, as_of))


# --- sales ------------------------------------------------------------------


def sales_summary(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Sales per channel and seller name over the export."""
    return sales.sales_summary(order_lines(spark, data_dir, days, as_of))


def sales_summary_null_keys(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Sales summary keeping NULL channel and NULL seller as groups of their own."""
    return sales.sales_summary(order_lines(spark, data_dir, days, as_of), keep_null_keys=True)


def sort_summary(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """The sales summary in its published order."""
    return sales.sort_summary(sales_summary(spark, data_dir, days, as_of))


def margin_by_channel(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Total margin per channel, seller-less lines included."""
    return sales.margin_by_channel(order_lines(spark, data_dir, days, as_of))


def rank_channels(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Channels by margin, highest first."""
    return sales.rank_channels(margin_by_channel(spark, data_dir, days, as_of))


def margin_reconciliation(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Channel margin against summary margin per channel."""
    return sales.margin_reconciliation(order_lines(spark, data_dir, days, as_of))


def summary_rollup(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Sales summary with channel subtotals and a grand total."""
    return sales.summary_rollup(order_lines(spark, data_dir, days, as_of))


def daily_sales(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Sales per calendar day and channel."""
    return sales.daily_sales(order_lines(spark, data_dir, days, as_of))


def monthly_margin_trend(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Margin per month and channel with the previous month's margin."""
    return sales.monthly_margin_trend(order_lines(spark, data_dir, days, as_of))


def cumulative_margin(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Running margin per channel by day."""
    return sales.cumulative_margin(order_lines(spark, data_dir, days, as_of))


def order_totals(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Totals per kept order version in the period."""
    kept = kept_versions(spark, data_dir, days, as_of)
    return sales.order_totals(kept, tables.order_items(spark, data_dir))


def top_skus_by_revenue(spark, data_dir, k=20, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """The k SKUs with the highest export revenue."""
    return sales.top_skus_by_revenue(order_lines(spark, data_dir, days, as_of), k)


def top_sellers_per_channel(spark, data_dir, k=5, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """The k sellers with the highest margin in each channel."""
    return sales.top_sellers_per_channel(sales_summary(spark, data_dir, days, as_of), k)


def sku_category_summary(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Lines, units, revenue and margin per product category."""
    return sales.sku_category_summary(order_lines(spark, data_dir, days, as_of))


def delivery_lead_times(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Order-to-delivery hours per channel for kept, delivered versions."""
    return sales.delivery_lead_times(kept_versions(spark, data_dir, days, as_of))


def period_comparison(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Channel margin in the current period against the period before it."""
    return sales.period_comparison(*_inputs(spark, data_dir), days, as_of)


# --- funnel -------------------------------------------------------------------


def status_matrix(spark, data_dir):
    """0/1 status flags per business order across all its versions."""
    return funnel.status_matrix(tables.order_versions(spark, data_dir))


def stage_backfill(spark, data_dir):
    """Status flags after the delivered back-fill."""
    return funnel.stage_backfill(status_matrix(spark, data_dir))


def stage_counts(spark, data_dir):
    """Business orders at each funnel stage."""
    return funnel.stage_counts(stage_backfill(spark, data_dir))


def funnel_conversion(spark, data_dir):
    """The five dashboard conversion ratios."""
    return funnel.funnel_conversion(stage_counts(spark, data_dir))


def funnel_by_channel(spark, data_dir):
    """The five conversion ratios per channel."""
    return funnel.funnel_by_channel(tables.order_versions(spark, data_dir))


def implied_stage_closure(spark, data_dir, implies=None):
    """Stage counts under a transitive stage-implication map."""
    closed = funnel.stage_closure(status_matrix(spark, data_dir), implies or funnel.DEFAULT_IMPLIES)
    counts = funnel.stage_counts(closed)
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).alias("orders"))
                    for s in funnel.STAGES
                ]
            )
        )
    )


# --- checks -------------------------------------------------------------------


def qty_le_0(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Export lines with a non-positive quantity."""
    return quality.qty_le_0(order_lines(spark, data_dir, days, as_of))


def margin_lt_0(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Export lines with a negative margin."""
    return quality.margin_lt_0(order_lines(spark, data_dir, days, as_of))


def missing_refs(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Export lines with no seller or a missing or empty channel."""
    return quality.missing_refs(order_lines(spark, data_dir, days, as_of))


def duplicate_external_ids(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Business order keys on more than one export row."""
    return quality.duplicate_external_ids(order_lines(spark, data_dir, days, as_of))


def quality_gate(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Issue counts of the four checks, their total and the verdict."""
    return quality.gate_from_lines(order_lines(spark, data_dir, days, as_of))


def duplicate_external_ids_raw(spark, data_dir):
    """Keys on more than one stored version row."""
    return quality.duplicate_external_ids_raw(tables.order_versions(spark, data_dir))


def orphan_items(spark, data_dir):
    """Order lines of no stored version."""
    return quality.orphan_items(tables.order_items(spark, data_dir), tables.order_versions(spark, data_dir))


def unknown_seller_orders(spark, data_dir):
    """Versions naming a seller id missing from the seller table."""
    return quality.unknown_seller_orders(
        tables.order_versions(spark, data_dir), tables.sellers(spark, data_dir)
    )


def repeated_rows(spark, data_dir):
    """Exact copies per stored table."""
    return quality.repeated_rows(
        {name: tables.read_table(spark, data_dir, name) for name in ("sellers", "order_versions", "order_items")}
    )


def schema_contract(spark, data_dir):
    """Not-null and primary-key violations of the three stored tables."""
    return quality.schema_contract(
        {name: tables.read_table(spark, data_dir, name) for name in ("sellers", "order_versions", "order_items")},
        quality.REQUIRED_COLUMNS,
        quality.PRIMARY_KEYS,
    )


def future_dated_orders(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Versions with a time after the reference time."""
    return quality.future_dated_orders(tables.order_versions(spark, data_dir), as_of)


def timestamp_order_violations(spark, data_dir):
    """Versions whose times contradict each other or their status."""
    return quality.timestamp_order_violations(tables.order_versions(spark, data_dir))


def status_domain_check(spark, data_dir):
    """Raw status values against the six known statuses."""
    return quality.status_domain_check(tables.order_versions(spark, data_dir))


def channel_variants(spark, data_dir):
    """Raw channel values with their canonical spelling."""
    return quality.channel_variants(tables.order_versions(spark, data_dir))


def version_counts(spark, data_dir):
    """Distribution of versions per business order."""
    return quality.version_counts(tables.order_versions(spark, data_dir))


def orders_without_items(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Kept versions in the period with no order lines."""
    kept = kept_versions(spark, data_dir, days, as_of)
    return export.without_lines(kept, tables.order_items(spark, data_dir)).select(
        F.col("id").alias("order_id"), "external_id", "status"
    )


# --- approximate aggregates and history ---------------------------------------


def approx_orders_by_channel(spark, data_dir):
    """Estimated distinct business orders per channel."""
    return approx.approx_orders_by_channel(tables.order_versions(spark, data_dir))


def approx_distinct_skus_by_seller(spark, data_dir):
    """Estimated distinct SKUs per seller id."""
    return approx.approx_distinct_skus_by_seller(
        tables.order_versions(spark, data_dir), tables.order_items(spark, data_dir)
    )


def approx_lead_time_quantiles(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Approximate lead-time quantiles per channel."""
    return approx.approx_lead_time_quantiles(kept_versions(spark, data_dir, days, as_of))


def approx_top_skus(spark, data_dir, share=0.01):
    """SKUs holding at least a given share of all lines."""
    return approx.approx_top_skus(tables.order_items(spark, data_dir), share)


def sampled_revenue_estimate(
    spark, data_dir, fraction=0.01, seed="sample", days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF
):
    """Revenue per channel estimated from a repeatable sample of export rows."""
    return approx.sampled_revenue_estimate(order_lines(spark, data_dir, days, as_of), fraction, seed)


def dedup_rule_disagreements(spark, data_dir):
    """Orders whose best version is not their latest-updated one."""
    return history.dedup_rule_disagreements(tables.order_versions(spark, data_dir))


def status_transitions(spark, data_dir):
    """Counts of consecutive status pairs per order."""
    return history.status_transitions(tables.order_versions(spark, data_dir))


# --- seller dimension -----------------------------------------------------------


def seller_name_collisions(spark, data_dir):
    """Normalised seller names shared by several ids."""
    return sellers_ops.seller_name_collisions(tables.sellers(spark, data_dir))


def seller_identity_groups(spark, data_dir):
    """Seller ids grouped transitively by shared normalised names."""
    return sellers_ops.seller_identity_groups(tables.sellers(spark, data_dir))


def seller_scorecard(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Per seller: orders, lines, revenue, margin, margin rate and problem-line shares."""
    return sales.seller_scorecard(order_lines(spark, data_dir, days, as_of))


def seller_margin_trend(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Margin per seller and month with the previous month's margin."""
    return sales.seller_margin_trend(order_lines(spark, data_dir, days, as_of))


def status_regressions(spark, data_dir):
    """Consecutive versions whose status moves back in the lifecycle."""
    return history.status_regressions(tables.order_versions(spark, data_dir))


def stalled_orders(spark, data_dir, stale_days=14, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Kept versions still open with no update for ``stale_days`` days before as_of."""
    return quality.stalled_orders(kept_versions(spark, data_dir, days, as_of), as_of, stale_days)


def bought_together(spark, data_dir, min_orders=2, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Pairs of SKUs in the same orders, with how much more often than chance they meet."""
    return demand.bought_together(kept_versions(spark, data_dir, days, as_of), tables.order_items(spark, data_dir), min_orders)


def demand_forecast(spark, data_dir, cut="2024-12-04T00:00:00"):
    """Units expected of each SKU in the 28 days from ``cut``, beside those sold."""
    kept = export.dedup_orders(tables.order_versions(spark, data_dir))
    return demand.demand_forecast(kept, tables.order_items(spark, data_dir), cut)


def margin_development(spark, data_dir, first="2024-01", last="2024-12"):
    """Each month's margin as known at successive month ends."""
    return development.margin_development(tables.order_versions(spark, data_dir), tables.order_items(spark, data_dir), first, last)


def seller_name_at_order(spark, data_dir):
    """The name each version's seller had at the order time, and whether it has changed since."""
    history = feeds.seller_history(spark, data_dir)
    return sellers_ops.seller_name_at_order(tables.order_versions(spark, data_dir), tables.sellers(spark, data_dir), history)


def sketch_root(spark, data_dir):
    """Where the stored daily sketches of active orders lie."""
    return storage.job_dir(spark, "daily_orders", data_dir)


def distinct_orders_by_range(spark, data_dir):
    """Estimated distinct orders active in the 1, 7, 28 and 91 days up to each day, from stored daily sketches."""
    sketches = activity.daily_sketches(tables.order_versions(spark, data_dir))
    return activity.distinct_orders_by_range(storage.refresh(sketches, sketch_root(spark, data_dir)))


def time_to_delivery(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Share of orders still undelivered after each number of days, per channel."""
    return activity.time_to_delivery(tables.order_versions(spark, data_dir), as_of)


def open_orders_over_time(spark, data_dir):
    """Orders opened, closed and open at every moment of change."""
    return activity.open_orders_over_time(tables.order_versions(spark, data_dir))


def frequent_sku_sets(spark, data_dir, min_orders=2):
    """Largest sets of three or more SKUs that the same orders hold."""
    kept = export.dedup_orders(tables.order_versions(spark, data_dir))
    return itemsets.frequent_sku_sets(kept, tables.order_items(spark, data_dir), min_orders)


def status_paths(spark, data_dir, pattern=("paid", "cancelled")):
    """Whole status histories of orders, with how many orders have each and whether the pattern occurs."""
    return history.status_paths(tables.order_versions(spark, data_dir), pattern)


def margin_percentiles(spark, data_dir, days=DEFAULT_DAYS, as_of=DEFAULT_AS_OF):
    """Exact percentiles of line margin per channel over the export."""
    return sales.margin_percentiles(order_lines(spark, data_dir, days, as_of))


def misspelt_seller_names(spark, data_dir):
    """Pairs of seller names that differ by one or two typing errors."""
    return sellers_ops.misspelt_seller_names(tables.sellers(spark, data_dir))


def seller_margin_breaks(spark, data_dir):
    """Periods of steady daily margin of each seller."""
    return breaks.seller_margin_breaks(export.dedup_orders(tables.order_versions(spark, data_dir)), tables.order_items(spark, data_dir))
