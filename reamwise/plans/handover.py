"""New reps for accounts whose rep has left."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reamwise.functions.measures import money
from reamwise.model import Model
from reamwise.plans.accounts import account_lifetime_value
from reamwise.plans.reps import rep_scorecard


def deal_accounts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add new_rep_id: each account goes to the rep with the lowest load, which grows by the account's cents.

    Rows come by territory: first its reps with their loads, then its accounts in the
    order in which they are dealt.  Only the loads of one territory's reps are kept.
    """
    territory, loads = None, []
    for batch in batches:
        rows = batch.to_pydict()
        new = []
        for place, is_account, cents, id in zip(rows["territory_id"], rows["is_account"], rows["cents"], rows["id"]):
            if place != territory:
                territory, loads = place, []
            if not is_account:
                heapq.heappush(loads, (cents, id))
                new.append(None)
            elif loads:
                load, rep = loads[0]
                heapq.heapreplace(loads, (load + cents, rep))
                new.append(rep)
            else:
                new.append(None)
        yield batch.append_column("new_rep_id", pa.array(new, pa.int64()))


def accounts_to_reassign(m: Model) -> DataFrame:
    """(account_id, territory_id, old_rep_id, revenue_usd) of accounts whose rep is missing or not active.

    Without a current territory, that of the latest owner with a known one counts.
    """
    placed = m.reps.join(m.territories.select("territory_id"), "territory_id").select("rep_id", F.col("territory_id").alias("owner_territory"))
    latest = (m.owner_intervals.join(placed, "rep_id").groupBy("account_id")
              .agg(F.max_by("owner_territory", "valid_from").alias("owner_territory")))
    return (m.accounts_dim.select("account_id", "rep_id", "territory_id")
            .join(active_reps(m).withColumn("active", F.lit(True)), "rep_id", "left").filter("active is null")
            .join(latest, "account_id", "left")
            .join(account_lifetime_value(m).select("account_id", "revenue_usd"), "account_id")
            .select("account_id", F.coalesce("territory_id", "owner_territory").cast("int").alias("territory_id"),
                    F.col("rep_id").alias("old_rep_id"), "revenue_usd"))


def active_reps(m: Model) -> DataFrame:
    """rep_id of the reps hired by as_of who have not left by then."""
    return m.reps.filter((F.col("hire_date") <= m.as_of) & (F.col("end_date").isNull() | (F.col("end_date") > m.as_of))).select("rep_id")


def account_reassignment(m: Model) -> DataFrame:
    """A new rep in the same territory for every account whose rep is missing or has left, spreading revenue evenly.

    Accounts are dealt by revenue, highest first, each to the rep whose accounts bring
    in the least so far.  Each step depends on the one before, so a territory is dealt
    in one pass over its sorted accounts, which keeps nothing but the reps' loads.
    """
    def cents(usd: str):
        return (F.col(usd) * 100).cast("bigint").alias("cents")

    none = F.lit(None).cast("bigint")
    reps = (rep_scorecard(m).join(active_reps(m), "rep_id").filter("territory_id is not null")
            .select("territory_id", F.lit(False).alias("is_account"), cents("revenue_usd"), F.col("rep_id").alias("id"), none.alias("old_rep_id")))
    accounts = accounts_to_reassign(m).select("territory_id", F.lit(True).alias("is_account"), cents("revenue_usd"),
                                              F.col("account_id").alias("id"), "old_rep_id")
    # Accounts without a territory get no rep and are spread by their id.
    spread = F.when(F.col("territory_id").isNull(), F.col("id"))
    rows = (reps.unionByName(accounts).repartition("territory_id", spread)
            .sortWithinPartitions("territory_id", "is_account", F.desc("cents"), "id"))
    return (rows.mapInArrow(deal_accounts, "territory_id int, is_account boolean, cents bigint, id bigint, old_rep_id bigint, new_rep_id bigint")
            .filter("is_account")
            .select(F.col("id").alias("account_id"), "territory_id", "old_rep_id", "new_rep_id",
                    money(F.col("cents").cast("decimal(18,0)") * F.lit("0.01").cast("decimal(3,2)")).alias("revenue_usd")))
