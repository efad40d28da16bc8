"""The cleaned business model every report is built on.

:class:`Model` reads the raw tables of one data folder with their declared
schemas and derives, lazily and once per model, the cleaned frames the
reports share:

* ``accepted_versions`` - valid order-feed rows, one per (order_id, version)
* ``current_orders`` - the highest accepted version of each order
* ``live_orders`` - current orders that are not cancelled
* ``order_lines`` - live orders unpivoted to one row per paper type ordered
* ``accounts_dim`` - one clean row per account with its current rep and territory
* ``owner_intervals`` - non-overlapping account ownership periods
* ``clean_visits``, ``valid_responses``, ``clean_tickets`` - cleaned feeds

``as_of`` is the latest live order date, kept as a scalar subquery so that
plans stay lazy and the date is never taken from the clock.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reamwise.functions.text import clean_name, name_key
from reamwise.operators.intervals import non_overlapping_periods
from reamwise.sources import ingest
from reamwise.sources.tables import read_table

PAPER_TYPES = ("standard", "gloss", "poster")


# Codes of the accepted statuses, so the latest-version choice stays fixed-width.
STATUS_CODES = {"placed": 0, "amended": 1, "cancelled": 2}
VERSION_VALUES = ["account_id", "occurred_at", "received_at", "standard_qty", "gloss_qty", "poster_qty",
                  "standard_amt_usd", "gloss_amt_usd", "poster_amt_usd"]


def current_order_rows(accepted: DataFrame) -> DataFrame:
    """The current state of each order: its accepted version with the highest number.

    ``accepted`` may hold repeated copies of a version.  The choice is one
    hash aggregation of per-column ``max_by(value, version)`` over
    fixed-width values (status travels as a small code), so it combines
    map-side and copies or older versions never cross the shuffle.
    Quantities count NULL as 0 and total_qty is recomputed from them; the
    order amount is the sum of the three paper amounts with NULL as 0.  The
    result depends only on the set of accepted versions, not on arrival order.
    """
    code = F.lit(None).cast("int")
    for name, value in STATUS_CODES.items():
        code = F.when(F.col("status") == name, F.lit(value)).otherwise(code)
    latest = (accepted.withColumn("_status", code)
              .groupBy("order_id")
              .agg(F.max("version").alias("version"),
                   *[F.max_by(c, "version").alias(c) for c in [*VERSION_VALUES, "_status"]]))
    status = F.lit(None).cast("string")
    for name, value in STATUS_CODES.items():
        status = F.when(F.col("_status") == value, F.lit(name)).otherwise(status)
    return current_order_columns(latest.withColumn("status", status).drop("_status"))


def current_order_columns(latest: DataFrame) -> DataFrame:
    """Derived quantity, amount and cancellation columns of chosen order versions."""
    qty = {c: F.coalesce(F.col(c), F.lit(0)).cast("int") for c in ("standard_qty", "gloss_qty", "poster_qty")}
    amt = [F.coalesce(F.col(f"{t}_amt_usd"), F.lit(0)) for t in PAPER_TYPES]
    return latest.select(
        "order_id", "account_id",
        F.col("occurred_at").cast("date").alias("order_date"),
        "occurred_at", "received_at", "version", "status",
        qty["standard_qty"].alias("standard_qty"),
        qty["gloss_qty"].alias("gloss_qty"),
        qty["poster_qty"].alias("poster_qty"),
        (qty["standard_qty"] + qty["gloss_qty"] + qty["poster_qty"]).cast("int").alias("total_qty"),
        (amt[0] + amt[1] + amt[2]).cast("decimal(18,2)").alias("amount_usd"),
        (F.col("status") == "cancelled").alias("is_cancelled"),
        *[F.col(f"{t}_amt_usd") for t in PAPER_TYPES],
    )


def order_line_rows(orders: DataFrame, keep: list[str]) -> DataFrame:
    """One row per order and paper type with a quantity above 0, with the order's columns ``keep``.

    ``orders`` has a quantity and an amount column per paper type; a NULL amount is 0.
    """
    lines = F.explode(F.array(*[
        F.struct(F.lit(t).alias("paper_type"), F.col(f"{t}_qty").alias("qty"),
                 F.coalesce(F.col(f"{t}_amt_usd"), F.lit(0)).cast("decimal(18,2)").alias("amount_usd"))
        for t in PAPER_TYPES]))
    return orders.select(*keep, lines.alias("_line")).select(*keep, "_line.*").filter(F.col("qty") > 0)


class Model:
    """Raw and cleaned frames of one data folder.

    ``base`` is the folder holding one ``<table>.parquet`` per raw table.
    ``tables`` may supply any raw table as a DataFrame instead (for small
    hand-built inputs); it must have the declared columns.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._tables = dict(tables or {})

    def raw(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        if self.base is None:
            raise KeyError(f"no table {name!r} and no data folder")
        return read_table(self.spark, self.base, name)

    # ------------------------------------------------------------ orders
    @cached_property
    def accepted_versions(self) -> DataFrame:
        return ingest.order_feed_rows(self.raw("orders_feed")).accepted

    @cached_property
    def valid_versions(self) -> DataFrame:
        """Accepted feed rows before repeated copies are removed."""
        return ingest.order_feed_rows(self.raw("orders_feed")).valid

    @cached_property
    def current_orders_wide(self) -> DataFrame:
        """Current orders with the chosen version's per-paper amounts kept."""
        return current_order_rows(self.valid_versions)

    @cached_property
    def current_orders(self) -> DataFrame:
        return self.current_orders_wide.drop(*[f"{t}_amt_usd" for t in PAPER_TYPES])

    @cached_property
    def live_orders(self) -> DataFrame:
        return self.current_orders.filter(~F.col("is_cancelled"))

    @cached_property
    def as_of(self) -> Column:
        """Latest live order date, as a scalar subquery column."""
        return self.live_orders.agg(F.max("order_date")).scalar()

    def as_of_or(self, as_of: str | None) -> Column:
        return F.lit(as_of).cast("date") if as_of is not None else self.as_of

    @cached_property
    def live_orders_wide(self) -> DataFrame:
        """Live orders with their per-paper amounts."""
        return self.current_orders_wide.filter(~F.col("is_cancelled"))

    @cached_property
    def order_lines(self) -> DataFrame:
        """Live orders as one row per paper type with a quantity above 0."""
        return (order_line_rows(self.live_orders_wide, ["order_id", "account_id", "order_date"])
                .select("order_id", "paper_type", "account_id", "order_date", "qty", "amount_usd"))

    # ------------------------------------------------------------ accounts and reps
    @cached_property
    def reps(self) -> DataFrame:
        return self.raw("sales_reps")

    @cached_property
    def territories(self) -> DataFrame:
        # Six territories; the table never grows, so broadcasting it is safe.
        return F.broadcast(self.raw("territories"))

    @cached_property
    def accounts_dim(self) -> DataFrame:
        """One clean row per account with its current rep and that rep's territory.

        The rep is kept only when it exists in sales_reps; the territory only
        when that rep's territory exists in territories.
        """
        acc = self.raw("accounts")
        name = clean_name(F.col("account_name"))
        reps = self.reps.select(F.col("rep_id").alias("_rep"), F.col("territory_id").alias("_terr"))
        terr = self.territories.select(F.col("territory_id").alias("_tid"), "territory_name")
        return (acc.withColumn("account_name", name)
                .withColumn("name_key", name_key(F.col("account_name")))
                .join(reps, acc["rep_id"] == F.col("_rep"), "left")
                .join(terr, F.col("_terr") == F.col("_tid"), "left")
                .select("account_id", "account_name", "name_key", "industry", "created_at",
                        F.col("_rep").alias("rep_id"), F.col("_tid").alias("territory_id"),
                        "territory_name", "latitude", "longitude"))

    @cached_property
    def owner_intervals(self) -> DataFrame:
        return non_overlapping_periods(self.raw("account_owners"), "account_id", "rep_id")

    # ------------------------------------------------------------ other feeds
    @cached_property
    def clean_visits(self) -> DataFrame:
        return ingest.clean_visit_rows(self.raw("web_visits"))

    @cached_property
    def delivered_visits(self) -> DataFrame:
        """Visits before repeated deliveries are removed."""
        return ingest.delivered_visit_rows(self.raw("web_visits"))

    @cached_property
    def valid_responses(self) -> DataFrame:
        return ingest.survey_rows(self.raw("survey_responses")).accepted

    @cached_property
    def clean_tickets(self) -> DataFrame:
        return ingest.clean_ticket_rows(self.raw("support_tickets"))


def over_folder(report: Callable[[Model], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The report, with its default parameters, as a function of a session and a data folder."""
    def run(spark: SparkSession, base: str) -> DataFrame:
        return report(Model(spark, base))
    run.__name__, run.__doc__ = report.__name__, report.__doc__
    return run
