"""Declared schemas of the raw tables.

Reading with a declared schema (instead of inferring it) pins column types,
so a changed upstream file fails loudly at the scan rather than silently
changing a report's types.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TERRITORIES = _schema(
    ("territory_id", IntegerType()), ("territory_name", StringType()),
    ("country_code", StringType()))

PRICE_BOOK = _schema(
    ("paper_type", StringType()), ("valid_from", DateType()), ("valid_to", DateType()),
    ("unit_price_usd", DecimalType(10, 2)))

SALES_REPS = _schema(
    ("rep_id", LongType()), ("rep_name", StringType()), ("email", StringType()),
    ("territory_id", IntegerType()), ("manager_id", LongType()), ("hire_date", DateType()),
    ("end_date", DateType()), ("monthly_quota_usd", DecimalType(12, 2)))

ACCOUNTS = _schema(
    ("account_id", LongType()), ("account_name", StringType()), ("website", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()), ("primary_contact", StringType()),
    ("contact_email", StringType()), ("rep_id", LongType()), ("industry", StringType()),
    ("created_at", TimestampNTZType()))

ACCOUNT_OWNERS = _schema(
    ("account_id", LongType()), ("rep_id", LongType()), ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()))

ORDERS_FEED = _schema(
    ("order_id", LongType()), ("version", IntegerType()), ("account_id", LongType()),
    ("occurred_at", TimestampNTZType()), ("received_at", TimestampNTZType()),
    ("status", StringType()), ("standard_qty", IntegerType()), ("gloss_qty", IntegerType()),
    ("poster_qty", IntegerType()), ("total_qty", IntegerType()),
    ("standard_amt_usd", DecimalType(12, 2)), ("gloss_amt_usd", DecimalType(12, 2)),
    ("poster_amt_usd", DecimalType(12, 2)), ("total_amt_usd", DecimalType(14, 2)),
    ("notes", StringType()))

WEB_VISITS = _schema(
    ("visit_id", LongType()), ("account_id", LongType()), ("occurred_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()), ("channel", StringType()), ("page", StringType()),
    ("query_string", StringType()), ("device", StringType()))

SURVEY_RESPONSES = _schema(
    ("response_id", LongType()), ("account_id", LongType()), ("order_id", LongType()),
    ("submitted_at", TimestampNTZType()), ("nps_score", IntegerType()), ("csat", IntegerType()),
    ("comment", StringType()), ("survey_channel", StringType()))

SUPPORT_TICKETS = _schema(
    ("ticket_id", LongType()), ("account_id", LongType()), ("order_id", LongType()),
    ("assignee_rep_id", LongType()), ("opened_at", TimestampNTZType()),
    ("first_response_at", TimestampNTZType()), ("closed_at", TimestampNTZType()),
    ("status", StringType()), ("priority", StringType()), ("category", StringType()),
    ("subject", StringType()))

QUOTES = _schema(
    ("quote_id", LongType()), ("account_id", LongType()), ("rep_id", LongType()),
    ("created_at", TimestampNTZType()), ("expected_order_date", DateType()), ("status", StringType()),
    ("closed_at", TimestampNTZType()), ("order_id", LongType()), ("amount_usd", DecimalType(14, 2)))

INVOICE_LINES = _schema(
    ("invoice_line_id", LongType()), ("order_id", LongType()), ("paper_type", StringType()),
    ("invoice_date", DateType()), ("qty", IntegerType()), ("unit_price_usd", DecimalType(10, 2)),
    ("discount_pct", DecimalType(5, 2)), ("returned_qty", IntegerType()))

SURVEY_INVITATIONS = _schema(
    ("invitation_id", LongType()), ("account_id", LongType()), ("order_id", LongType()),
    ("sent_at", TimestampNTZType()), ("survey_channel", StringType()), ("bounced", BooleanType()))

RAW_SCHEMAS: dict[str, StructType] = {
    "territories": TERRITORIES,
    "price_book": PRICE_BOOK,
    "sales_reps": SALES_REPS,
    "accounts": ACCOUNTS,
    "account_owners": ACCOUNT_OWNERS,
    "orders_feed": ORDERS_FEED,
    "web_visits": WEB_VISITS,
    "survey_responses": SURVEY_RESPONSES,
    "support_tickets": SUPPORT_TICKETS,
    "quotes": QUOTES,
    "invoice_lines": INVOICE_LINES,
    "survey_invitations": SURVEY_INVITATIONS,
}
