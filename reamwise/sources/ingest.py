"""Ingestion: validate raw rows, quarantine the bad ones, keep one row per entity.

Each ``*_rows`` function is a pure transformation returning lazy DataFrames;
each ``ingest_*`` job writes them to tables and returns the accepted table as
read back, so a rerun over the same input rewrites identical files.

Deduplication uses aggregations (``dropDuplicates``, ``max_by``) rather than
windows: they combine map-side, so repeated deliveries shrink before the
shuffle and a key holding many copies never becomes one large sorted group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reamwise.functions.calendar import hours_between
from reamwise.functions.text import nfc, strip_whitespace
from reamwise.sources.schemas import ORDERS_FEED, SUPPORT_TICKETS, SURVEY_RESPONSES
from reamwise.sources.sinks import write_table

# Order statuses the order system may send, after trimming and lower-casing.
ORDER_STATUSES = ("placed", "amended", "cancelled")
# Acquisition channels of web visits; anything else becomes 'unknown'.
CHANNELS = ("direct", "search", "social", "display", "email", "referral")
UNKNOWN_CHANNEL = "unknown"
QUANTITY_COLUMNS = ("standard_qty", "gloss_qty", "poster_qty")


@dataclass(frozen=True)
class Split:
    """Accepted rows and quarantined rows (with a ``reason`` column) of one input.

    ``valid`` holds the accepted rows before repeated copies are removed,
    for consumers that combine copies themselves.
    """

    accepted: DataFrame
    rejected: DataFrame
    valid: DataFrame | None = None


def normalised_status(col: Column) -> Column:
    return F.lower(strip_whitespace(col))


def normalised_channel(col: Column) -> Column:
    """Channel trimmed and lower-cased; NULL or unexpected values become 'unknown'."""
    c = F.lower(strip_whitespace(col))
    return F.when(c.isin(*CHANNELS), c).otherwise(F.lit(UNKNOWN_CHANNEL))


# ---------------------------------------------------------------- orders feed

def order_rejection_reason(df: DataFrame) -> Column:
    """Comma-separated reasons a feed row is rejected, NULL for a good row."""
    status = normalised_status(F.col("status"))
    negative = F.lit(False)
    for q in QUANTITY_COLUMNS:
        negative = negative | F.coalesce(F.col(q) < 0, F.lit(False))
    reasons = F.concat_ws(
        ",",
        F.when(F.col("account_id").isNull(), F.lit("null_account")),
        F.when(~F.coalesce(status.isin(*ORDER_STATUSES), F.lit(False)), F.lit("bad_status")),
        F.when(negative, F.lit("negative_qty")),
    )
    return F.when(reasons != "", reasons)


def order_feed_rows(feed: DataFrame) -> Split:
    """Validate order-feed rows.

    A row is rejected when account_id is NULL, its normalised status is not a
    known status, or a quantity is negative.  Accepted rows keep their source
    values except status, which is normalised; one row is kept per
    ``(order_id, version)`` because a version's content never changes.
    """
    cols = ORDERS_FEED.fieldNames()
    tagged = feed.select(*cols).withColumn("reason", order_rejection_reason(feed))
    valid = (tagged.filter(F.col("reason").isNull())
             .withColumn("status", normalised_status(F.col("status")))
             .select(*cols))
    accepted = valid.dropDuplicates(["order_id", "version"])
    rejected = tagged.filter(F.col("reason").isNotNull()).dropDuplicates()
    return Split(accepted, rejected, valid)


def ingest_orders_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted order versions to ``out_dir/accepted`` and bad rows to ``out_dir/quarantine``."""
    split = order_feed_rows(feed)
    write_table(split.rejected, f"{out_dir}/quarantine")
    write_table(split.accepted.repartition("order_id"), f"{out_dir}/accepted")
    return feed.sparkSession.read.parquet(f"{out_dir}/accepted")


# ---------------------------------------------------------------- web visits

def delivered_visit_rows(visits: DataFrame) -> DataFrame:
    """Every delivery of a visit, channel normalised, with the visit's date."""
    return visits.select("visit_id", "account_id", "occurred_at", "received_at",
                         F.col("occurred_at").cast("date").alias("visit_date"),
                         normalised_channel(F.col("channel")).alias("channel"),
                         "page", "query_string", "device")


def clean_visit_rows(visits: DataFrame) -> DataFrame:
    """One row per visit_id, channel normalised, with the visit's date.

    Rows sharing a visit_id are repeated deliveries of one visit, so any one
    of them is the visit; the result does not depend on arrival order.
    """
    return delivered_visit_rows(visits.dropDuplicates(["visit_id"]))


def ingest_web_visits(visits: DataFrame, out_dir: str) -> DataFrame:
    """Write clean visits to ``out_dir/visits``, partitioned by visit_date."""
    clean = clean_visit_rows(visits)
    write_table(clean.hint("rebalance", "visit_date"), f"{out_dir}/visits", partition_by=["visit_date"])
    return (visits.sparkSession.read.parquet(f"{out_dir}/visits")
            .select(*[c for c in clean.columns]))


# ---------------------------------------------------------------- surveys

def survey_rows(responses: DataFrame) -> Split:
    """Validate survey answers and collapse resubmissions.

    Out-of-range scores (NPS outside 0-10, CSAT outside 1-5) become NULL and
    the original row is quarantined.  Comments are NFC-normalised and trimmed;
    blank comments become NULL.  Among responses for the same account and the
    same order only the latest submission is kept (ties: larger response_id);
    general surveys without an order are all kept.
    """
    cols = SURVEY_RESPONSES.fieldNames()
    nps_bad = F.coalesce((F.col("nps_score") < 0) | (F.col("nps_score") > 10), F.lit(False))
    csat_bad = F.coalesce((F.col("csat") < 1) | (F.col("csat") > 5), F.lit(False))
    rejected = responses.filter(nps_bad | csat_bad).withColumn(
        "reason", F.concat_ws(",", F.when(nps_bad, F.lit("nps_out_of_range")),
                              F.when(csat_bad, F.lit("csat_out_of_range"))))
    fixed = responses.select(
        "response_id", "account_id", "order_id", "submitted_at",
        F.when(~nps_bad, F.col("nps_score")).alias("nps_score"),
        F.when(~csat_bad, F.col("csat")).alias("csat"),
        "comment", "survey_channel")
    general = fixed.filter(F.col("order_id").isNull())
    # One aggregate per column, and comments cleaned last: reports that use scores only never read comments.
    newest, keys = F.struct("submitted_at", "response_id"), ["account_id", "order_id"]
    latest = (fixed.filter(F.col("order_id").isNotNull()).groupBy(*keys)
              .agg(*[F.max_by(c, newest).alias(c) for c in cols if c not in keys]))
    comment = strip_whitespace(nfc(F.col("comment")))
    accepted = general.unionByName(latest).withColumn("comment", F.when(comment != "", comment))
    return Split(accepted.select(*cols), rejected)


def ingest_survey_responses(responses: DataFrame, out_dir: str) -> DataFrame:
    """Write valid responses to ``out_dir/responses`` and bad scores to ``out_dir/quarantine``."""
    split = survey_rows(responses)
    write_table(split.rejected, f"{out_dir}/quarantine")
    write_table(split.accepted, f"{out_dir}/responses")
    return responses.sparkSession.read.parquet(f"{out_dir}/responses")


# ---------------------------------------------------------------- tickets

def clean_ticket_rows(tickets: DataFrame) -> DataFrame:
    """Flag impossible timestamps and derive response and resolution hours.

    A ticket is invalid when it closes before it opens, is answered before
    it opens, or is answered after it closed.  Hours are NULL for invalid
    tickets, and when there is no answer or no close yet.
    """
    opened, first, closed = F.col("opened_at"), F.col("first_response_at"), F.col("closed_at")
    invalid = (F.coalesce(closed < opened, F.lit(False))
               | F.coalesce(first < opened, F.lit(False))
               | F.coalesce(first > closed, F.lit(False)))
    cols = [c for c in SUPPORT_TICKETS.fieldNames() if c != "subject"]
    return (tickets.select(*cols, strip_whitespace(F.col("subject")).alias("subject"))
            .withColumn("is_open", closed.isNull())
            .withColumn("invalid", invalid)
            .withColumn("response_hours", F.when(~F.col("invalid"), hours_between(opened, first)))
            .withColumn("resolution_hours", F.when(~F.col("invalid"), hours_between(opened, closed))))


def ingest_support_tickets(tickets: DataFrame, out_dir: str) -> DataFrame:
    """Write clean tickets to ``out_dir/tickets``."""
    write_table(clean_ticket_rows(tickets), f"{out_dir}/tickets")
    return tickets.sparkSession.read.parquet(f"{out_dir}/tickets")
