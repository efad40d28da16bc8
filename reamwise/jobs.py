"""Report entry points taking ``(spark, data_folder)``.

Each function builds a :class:`~reamwise.model.Model` over the folder holding
the raw tables (one ``<table>.parquet`` each) and returns the named report
with its default parameters, as a lazy DataFrame.  Jobs that write tables
(ingestion, merges, publishing, streams) keep them under the shared
checkpoint folder of the session unless told otherwise.
"""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from reamwise.model import Model, over_folder
from reamwise.plans import accounts, billing, changes, customers, drivers, handover, history, learning, products, publishing, \
    quality, quotes, reps, sales, satisfaction, service, web
from reamwise.session import table_home
from reamwise.sources import ingest
from reamwise.sources.current_table import merge_current_orders, read_current_orders
from reamwise.sources.tables import read_plain, read_table, table_path
from reamwise.streaming import orders as order_streams
from reamwise.streaming import visits as visit_streams


# ---------------------------------------------------------------- sales

revenue_by_territory = over_folder(sales.revenue_by_territory)
revenue_territory_rollup = over_folder(sales.revenue_territory_rollup)
sales_summary = over_folder(sales.sales_summary)
revenue_by_month = over_folder(sales.revenue_by_month)
revenue_growth = over_folder(sales.revenue_growth)
revenue_running_total = over_folder(sales.revenue_running_total)
revenue_seasonality = over_folder(sales.revenue_seasonality)
paper_type_mix = over_folder(sales.paper_type_mix)
top_accounts_by_revenue = over_folder(sales.top_accounts_by_revenue)
order_value_percentiles = over_folder(sales.order_value_percentiles)
order_amount_quantiles_approx = over_folder(sales.order_amount_quantiles_approx)
order_time_heatmap = over_folder(sales.order_time_heatmap)
revenue_cube = over_folder(sales.revenue_cube)
price_compliance = over_folder(sales.price_compliance)
stratified_order_sample = over_folder(sales.stratified_order_sample)
order_change_rate = over_folder(sales.order_change_rate)
order_lines_unpivot = over_folder(sales.order_lines_unpivot)
revenue_restatements = over_folder(changes.revenue_restatements)
price_volume_effects = over_folder(changes.price_volume_effects)
gross_to_net_revenue = over_folder(billing.gross_to_net_revenue)
account_revenue_bridge = over_folder(changes.account_revenue_bridge)


# ---------------------------------------------------------------- accounts

account_lifetime_value = over_folder(accounts.account_lifetime_value)
top_accounts_by_territory = over_folder(accounts.top_accounts_by_territory)
account_spend_tiers = over_folder(accounts.account_spend_tiers)
account_rfm = over_folder(accounts.account_rfm)
account_order_cadence = over_folder(accounts.account_order_cadence)
cohort_retention = over_folder(accounts.cohort_retention)
inactive_accounts = over_folder(accounts.inactive_accounts)
revenue_concentration_abc = over_folder(accounts.revenue_concentration_abc)
industry_profile = over_folder(accounts.industry_profile)
time_to_first_order = over_folder(accounts.time_to_first_order)
repeat_purchase_rate = over_folder(accounts.repeat_purchase_rate)
account_dimension = over_folder(accounts.account_dimension)
duplicate_account_names = over_folder(accounts.duplicate_account_names)
account_churn_by_month = over_folder(accounts.account_churn_by_month)
account_owner_intervals = over_folder(accounts.account_owner_intervals)
declining_accounts = over_folder(accounts.declining_accounts)
rep_portfolio_concentration = over_folder(reps.rep_portfolio_concentration)
similar_account_names = over_folder(accounts.similar_account_names)
nearest_accounts = over_folder(accounts.nearest_accounts)
account_territory_moves = over_folder(customers.account_territory_moves)


# ---------------------------------------------------------------- reps

rep_scorecard = over_folder(reps.rep_scorecard)
rep_leaderboard = over_folder(reps.rep_leaderboard)
rep_vs_peers = over_folder(reps.rep_vs_peers)
rep_yearly_growth = over_folder(reps.rep_yearly_growth)
rep_performance_tiers = over_folder(reps.rep_performance_tiers)
rep_account_dependency = over_folder(reps.rep_account_dependency)
rep_quota_attainment = over_folder(reps.rep_quota_attainment)
rep_team_rollup = over_folder(reps.rep_team_rollup)
rep_revenue_at_order_time = over_folder(reps.rep_revenue_at_order_time)
rep_ticket_handling = over_folder(reps.rep_ticket_handling)
rep_tenure_ramp = over_folder(reps.rep_tenure_ramp)
csat_by_rep = over_folder(reps.csat_by_rep)
reps_by_satisfaction_and_revenue = over_folder(reps.reps_by_satisfaction_and_revenue)
rep_discounting = over_folder(billing.rep_discounting)
rep_quote_win_rate = over_folder(quotes.rep_quote_win_rate)
rep_pipeline_coverage = over_folder(quotes.rep_pipeline_coverage)


# ---------------------------------------------------------------- web

web_sessions = over_folder(web.web_sessions)
channel_mix_by_account = over_folder(web.channel_mix_by_account)
account_web_engagement = over_folder(web.account_web_engagement)
high_frequency_visitors = over_folder(web.high_frequency_visitors)
monthly_active_accounts_approx = over_folder(web.monthly_active_accounts_approx)
frequent_query_strings_approx = over_folder(web.frequent_query_strings_approx)
feed_arrival_lag = over_folder(web.feed_arrival_lag)
last_touch_attribution = over_folder(web.last_touch_attribution)
linear_touch_attribution = over_folder(web.linear_touch_attribution)
web_funnel_by_channel = over_folder(web.web_funnel_by_channel)
visit_to_order_conversion = over_folder(web.visit_to_order_conversion)


# ---------------------------------------------------------------- satisfaction

nps_by_territory = over_folder(satisfaction.nps_by_territory)
nps_monthly_trend = over_folder(satisfaction.nps_monthly_trend)
survey_response_rate = over_folder(satisfaction.survey_response_rate)
ticket_resolution_sla = over_folder(satisfaction.ticket_resolution_sla)
ticket_backlog_by_day = over_folder(satisfaction.ticket_backlog_by_day)
ticket_category_trend = over_folder(satisfaction.ticket_category_trend)
reorder_after_ticket = over_folder(satisfaction.reorder_after_ticket)
at_risk_accounts = over_folder(satisfaction.at_risk_accounts)
account_health_profile = over_folder(satisfaction.account_health_profile)
survey_invitation_funnel = over_folder(service.survey_invitation_funnel)
nps_after_support = over_folder(service.nps_after_support)
ticket_first_response_sla = over_folder(service.ticket_first_response_sla)
comment_word_counts = over_folder(satisfaction.comment_word_counts)


# ---------------------------------------------------------------- quality

data_quality_report = over_folder(quality.data_quality_report)
sql_report_views = over_folder(quality.sql_report_views)


# ---------------------------------------------------------------- tables

def ingest_orders_feed(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or table_home(spark, base, "orders_feed")
    return ingest.ingest_orders_feed(read_table(spark, base, "orders_feed"), out)


def ingest_web_visits(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or table_home(spark, base, "web_visits")
    return ingest.ingest_web_visits(read_table(spark, base, "web_visits"), out)


def ingest_survey_responses(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or table_home(spark, base, "survey_responses")
    return ingest.ingest_survey_responses(read_table(spark, base, "survey_responses"), out)


def ingest_support_tickets(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or table_home(spark, base, "support_tickets")
    return ingest.ingest_support_tickets(read_table(spark, base, "support_tickets"), out)


def current_orders_upsert(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the feed, then merge its accepted versions into the current-orders table."""
    out = out_dir or table_home(spark, base, "orders_feed")
    accepted = ingest.ingest_orders_feed(read_table(spark, base, "orders_feed"), out)
    merge_current_orders(spark, f"{out}/current", accepted)
    return read_current_orders(spark, f"{out}/current")


def sales_lines(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Write the wide table of sales lines, partitioned by order month."""
    return sales.sales_lines(Model(spark, base), table or table_home(spark, base, "sales_lines"))


def reconcile_invoices(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the differences between orders and invoices, and the invoice lines that cannot be compared."""
    return billing.reconcile_invoices(Model(spark, base), out_dir or table_home(spark, base, "invoice_check"))


def merge_duplicate_accounts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer master and all facts under surviving account ids."""
    return customers.merge_duplicate_accounts(Model(spark, base), out_dir or table_home(spark, base, "customer_master"))


def account_activity_timeline(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Write every account's history in order of time."""
    return customers.account_activity_timeline(Model(spark, base), table or table_home(spark, base, "account_timeline"))


def publish_territory_monthly(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or table_home(spark, base, "territory_monthly")
    return publishing.publish_territory_monthly(Model(spark, base), out)


# ---------------------------------------------------------------- streams

def stream_current_orders(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the order feed into the current-orders table; reruns resume from the checkpoint."""
    out = out_dir or table_home(spark, base, "order_stream_current")
    return order_streams.stream_current_orders(spark, table_path(base, "orders_feed"), out)


def stream_daily_revenue(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the order feed into daily live revenue; reruns resume from the checkpoint."""
    out = out_dir or table_home(spark, base, "order_stream_daily")
    return order_streams.stream_daily_revenue(spark, table_path(base, "orders_feed"), out)


# ---------------------------------------------------------------- learned models

account_segments_kmeans = over_folder(learning.account_segments_kmeans)
churn_risk_model = over_folder(learning.churn_risk_model)
detractor_comment_classifier = over_folder(learning.detractor_comment_classifier)
demand_forecast = over_folder(learning.demand_forecast)
account_revenue_forecast = over_folder(learning.account_revenue_forecast)
satisfaction_drivers = over_folder(drivers.satisfaction_drivers)
account_reassignment = over_folder(handover.account_reassignment)


def account_monthly_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Store every account's state at the end of each closed month; reruns add newly closed months."""
    return history.account_monthly_history(Model(spark, base), out_dir or table_home(spark, base, "account_monthly_history"))


def stream_channel_hourly(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream web visits into hourly channel counts; reruns resume from the checkpoint."""
    out = out_dir or table_home(spark, base, "visit_stream_hourly")
    return visit_streams.stream_channel_hourly(spark, table_path(base, "web_visits"), out)


def stream_web_sessions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream web visits into sessions; reruns resume from the checkpoint."""
    out = out_dir or table_home(spark, base, "visit_stream_sessions")
    return visit_streams.stream_web_sessions(spark, table_path(base, "web_visits"), out)


# ---------------------------------------------------------------- products

def sales_top_products(spark: SparkSession, base: str) -> DataFrame:
    return products.sales_top_products(read_plain(spark, base, "lineitem"), read_plain(spark, base, "part"))


def satisfaction_return_rate(spark: SparkSession, base: str) -> DataFrame:
    return products.satisfaction_return_rate(read_plain(spark, base, "lineitem"), read_plain(spark, base, "part"))


def sales_discount_impact(spark: SparkSession, base: str) -> DataFrame:
    return products.sales_discount_impact(read_plain(spark, base, "lineitem"))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return products.products_bought_together(read_plain(spark, base, "lineitem"))


def satisfaction_ship_delay(spark: SparkSession, base: str) -> DataFrame:
    return products.satisfaction_ship_delay(read_plain(spark, base, "lineitem"), read_plain(spark, base, "orders"))


def report_names() -> list[str]:
    """Names of all reports and jobs here: the functions that need no more than a session and a data folder."""
    def needed(function) -> list[str]:
        return [p.name for p in inspect.signature(function).parameters.values() if p.default is p.empty]

    return sorted(name for name, f in globals().items() if inspect.isfunction(f) and needed(f) == ["spark", "base"])
