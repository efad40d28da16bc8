"""One customer master, and each account's history.

Duplicate accounts are merged into one customer whose orders, visits, answers and
tickets move along.  The activity timeline lines up everything that happened with
an account, and territory moves compare revenue before and after a change of rep.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reamwise.functions.measures import MONEY, money, zero
from reamwise.model import Model
from reamwise.operators.sequences import forward_micros, numbered, running_counts, span_number
from reamwise.plans.cleaned_sql import CLEANED_VIEWS
from reamwise.plans.web import SESSIONS_CTE, each_session
from reamwise.sources.snapshots import read_snapshot, write_snapshot

# ---------------------------------------------------------------- duplicate accounts

#: Attributes a customer takes from the first of its accounts that has them.
ATTRIBUTES = ("website", "primary_contact", "contact_email", "industry", "rep_id")


def surviving_accounts(m: Model) -> DataFrame:
    """(account_id, surviving_id) of every account: accounts with equal name keys are one customer, the smallest id stays."""
    names = m.accounts_dim.select("account_id", "name_key")
    # Aggregated and joined back, so a name that very many accounts share is never gathered.
    first = names.groupBy("name_key").agg(F.min("account_id").alias("surviving_id"))
    return names.join(first, "name_key").select("account_id", "surviving_id")


def under_survivor(facts: DataFrame, renamed: DataFrame) -> DataFrame:
    """``facts`` with the account_id of merged accounts replaced; rows of other accounts stay as they are."""
    return (facts.join(renamed, "account_id", "left")
            .withColumn("account_id", F.coalesce("surviving_id", "account_id"))
            .select(*facts.columns))


def merge_duplicate_accounts(m: Model, out_dir: str) -> DataFrame:
    """Merge duplicate accounts into one customer master and move their facts to the surviving account.

    Writes to ``out_dir``: account_ids (every old id with its surviving one), orders,
    visits, responses and tickets under surviving ids, and customers, which is
    returned.  Facts of accounts that are not in the accounts table keep their id and
    count for no customer.
    """
    ids = write_snapshot(surviving_accounts(m), f"{out_dir}/account_ids")
    renamed = ids.filter("account_id != surviving_id")
    facts = {"orders": m.live_orders, "visits": m.clean_visits, "responses": m.valid_responses, "tickets": m.clean_tickets}
    moved = {name: write_snapshot(under_survivor(rows, renamed), f"{out_dir}/{name}") for name, rows in facts.items()}

    dim = m.accounts_dim.select("account_id", "account_name", "industry", "created_at", "rep_id")
    accounts = (dim.join(m.raw("accounts").select("account_id", "website", "primary_contact", "contact_email"), "account_id")
                .join(ids, "account_id"))
    customers = accounts.groupBy(F.col("surviving_id").alias("account_id")).agg(
        F.min_by("account_name", "account_id").alias("account_name"),
        F.count("*").alias("n_merged"),
        *[F.min_by(a, F.when(F.col(a).isNotNull(), F.col("account_id"))).alias(a) for a in ATTRIBUTES],
        F.min("created_at").alias("created_at"))
    counts = {"orders": "n_orders", "visits": "n_visits", "responses": "n_responses", "tickets": "n_tickets"}
    for name, column in counts.items():
        sums = [F.count("*").alias(column)] + ([F.sum("amount_usd").alias("revenue_usd")] if name == "orders" else [])
        customers = customers.join(moved[name].groupBy("account_id").agg(*sums), "account_id", "left")
    return write_snapshot(customers.select(
        "account_id", "account_name", "n_merged", *ATTRIBUTES, "created_at", zero("n_orders").alias("n_orders"),
        money(F.coalesce("revenue_usd", F.lit(0))).alias("revenue_usd"),
        *[zero(c).alias(c) for c in ("n_visits", "n_responses", "n_tickets")]), f"{out_dir}/customers")


MERGE_DUPLICATE_ACCOUNTS_SQL = CLEANED_VIEWS + """
, ids AS (SELECT account_id, min(account_id) OVER (PARTITION BY name_key) AS surviving_id FROM accounts_dim),
known AS (
  SELECT i.surviving_id, d.account_id, d.account_name, a.website, a.primary_contact, a.contact_email, d.industry, d.rep_id,
         d.created_at
  FROM ids i JOIN accounts_dim d ON i.account_id = d.account_id JOIN accounts a ON i.account_id = a.account_id
),
master AS (
  SELECT surviving_id AS account_id, arg_min(account_name, account_id) AS account_name, count(*) AS n_merged,
         arg_min(website, account_id) FILTER (WHERE website IS NOT NULL) AS website,
         arg_min(primary_contact, account_id) FILTER (WHERE primary_contact IS NOT NULL) AS primary_contact,
         arg_min(contact_email, account_id) FILTER (WHERE contact_email IS NOT NULL) AS contact_email,
         arg_min(industry, account_id) FILTER (WHERE industry IS NOT NULL) AS industry,
         arg_min(rep_id, account_id) FILTER (WHERE rep_id IS NOT NULL) AS rep_id, min(created_at) AS created_at
  FROM known GROUP BY surviving_id
),
o AS (SELECT surviving_id, count(*) AS n, sum(amount_usd) AS usd FROM live JOIN ids USING (account_id) GROUP BY 1),
v AS (SELECT surviving_id, count(*) AS n FROM clean_visits JOIN ids USING (account_id) GROUP BY 1),
r AS (SELECT surviving_id, count(*) AS n FROM valid_responses JOIN ids USING (account_id) GROUP BY 1),
t AS (SELECT surviving_id, count(*) AS n FROM clean_tickets JOIN ids USING (account_id) GROUP BY 1)
SELECT m.*, coalesce(o.n, 0) AS n_orders, CAST(coalesce(o.usd, 0) AS DECIMAL(18, 2)) AS revenue_usd,
       coalesce(v.n, 0) AS n_visits, coalesce(r.n, 0) AS n_responses, coalesce(t.n, 0) AS n_tickets
FROM master m LEFT JOIN o ON m.account_id = o.surviving_id LEFT JOIN v ON m.account_id = v.surviving_id
LEFT JOIN r ON m.account_id = r.surviving_id LEFT JOIN t ON m.account_id = t.surviving_id
"""

# ---------------------------------------------------------------- timeline

#: Folders of the stored timeline; an account's entries are all in one of them.
ACCOUNT_GROUPS = 64
TIMELINE_COLUMNS = ["account_id", "seq", "happened_at", "kind", "source_id", "amount_usd", "nps_score"]


def account_group(account_id: Column) -> Column:
    return F.pmod(F.xxhash64(account_id), F.lit(ACCOUNT_GROUPS)).cast("int")


def account_timeline(m: Model) -> DataFrame:
    """Orders, web sessions, survey answers, tickets and changes of rep of every account, numbered in order of time.

    Entries at the same time are ordered by kind, then by source_id.  Accounts that
    are missing from the accounts table take part.  Numbers are given per account
    and day and shifted by the days before, so no account is sorted by one task.
    """
    def entries(rows: DataFrame, kind: str, at: str, source: str | None, **values: str) -> DataFrame:
        return rows.select("account_id", F.col(at).alias("happened_at"), F.lit(kind).alias("kind"),
                           (F.col(source) if source else F.lit(None)).cast("bigint").alias("source_id"),
                           F.col(values["usd"]).alias("amount_usd") if "usd" in values else F.lit(None).cast(MONEY).alias("amount_usd"),
                           F.col(values["nps"]).alias("nps_score") if "nps" in values else F.lit(None).cast("int").alias("nps_score"))

    sessions = each_session(m, lambda visits, keys: visits.select(*keys).distinct())
    rows = reduce(DataFrame.unionByName, [
        entries(m.live_orders, "order", "occurred_at", "order_id", usd="amount_usd"),
        entries(sessions, "session", "session_start", None),
        entries(m.valid_responses, "response", "submitted_at", "response_id", nps="nps_score"),
        entries(m.clean_tickets, "ticket", "opened_at", "ticket_id"),
        entries(m.owner_intervals, "owner", "valid_from", "rep_id")])
    order = [F.col(c) for c in ("happened_at", "kind", "source_id")]
    return (numbered(rows, "account_id", span_number(F.col("happened_at")), order, "seq")
            .withColumn("seq", F.col("seq").cast("bigint")).select(*TIMELINE_COLUMNS))


def account_activity_timeline(m: Model, table: str) -> DataFrame:
    """Write every account's timeline to ``table``, so that one account can be read without the others.

    Accounts are dealt to ACCOUNT_GROUPS folders.  Within a folder, files hold
    successive ranges of (account_id, seq), so their statistics rule out most of the
    rest; a very large account is spread over several files.
    """
    dealt = account_timeline(m).withColumn("account_group", account_group(F.col("account_id")))
    place = ["account_group", "account_id", "seq"]
    return write_snapshot(dealt.repartitionByRange(*place).sortWithinPartitions(*place), table, ["account_group"]) \
        .drop("account_group")


def timeline_of(spark: SparkSession, table: str, account_id: int) -> DataFrame:
    """One account's entries from the stored timeline; only the folder of its group is read."""
    group = spark.range(1).select(account_group(F.lit(account_id).cast("bigint"))).first()[0]
    return (read_snapshot(spark, table).filter((F.col("account_group") == group) & (F.col("account_id") == account_id))
            .select(*TIMELINE_COLUMNS).orderBy("seq"))


ACCOUNT_ACTIVITY_TIMELINE_SQL = CLEANED_VIEWS + SESSIONS_CTE + """
, entries AS (
  SELECT account_id, occurred_at AS happened_at, 'order' AS kind, order_id AS source_id, amount_usd, NULL AS nps_score FROM live
  UNION ALL SELECT account_id, session_start, 'session', NULL, NULL, NULL FROM sessions
  UNION ALL SELECT account_id, submitted_at, 'response', response_id, NULL, nps_score FROM valid_responses
  UNION ALL SELECT account_id, opened_at, 'ticket', ticket_id, NULL, NULL FROM clean_tickets
  UNION ALL SELECT account_id, valid_from, 'owner', rep_id, NULL, NULL FROM owner_intervals
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY happened_at, kind, source_id) AS seq,
       happened_at, kind, source_id, amount_usd, nps_score
FROM entries
"""

# ---------------------------------------------------------------- territory moves


def account_territory_moves(m: Model, days: int = 180) -> DataFrame:
    """Accounts that changed territory through a new rep, with revenue in the ``days`` before and after the move.

    Ownership periods without a known rep and territory are skipped, so a move is
    found across them.  Revenue in a window is the difference of the account's
    running revenue at its ends: orders and window ends are lined up and summed once,
    and orders are never paired with moves.
    """
    reps = (m.reps.join(m.territories.select("territory_id"), "territory_id").select("rep_id", "territory_id"))
    by_start = Window.partitionBy("account_id").orderBy("valid_from")
    moves = (m.owner_intervals.join(reps, "rep_id")
             .withColumn("from_territory_id", F.lag("territory_id").over(by_start))
             .filter("from_territory_id != territory_id")
             .select("account_id", F.col("valid_from").alias("moved_at"), "from_territory_id",
                     F.col("territory_id").alias("to_territory_id")))

    span = F.make_dt_interval(F.lit(days))
    ends = moves.select("account_id", "moved_at", F.explode(F.array(*[
        F.struct(F.lit(i).alias("end"), at.alias("at"))
        for i, at in enumerate((F.col("moved_at") - span, F.col("moved_at"), F.col("moved_at") + span))])).alias("e"))
    marks = ends.select("account_id", "moved_at", "e.end", "e.at", F.lit(0).cast(MONEY).alias("usd"))
    orders = (m.live_orders.join(moves.select("account_id").distinct(), "account_id", "left_semi")
              .select("account_id", F.lit(None).cast("timestamp_ntz").alias("moved_at"), F.lit(3).alias("end"),
                      F.col("occurred_at").alias("at"), F.col("amount_usd").alias("usd")))
    # At the same moment, window ends come before orders: a window includes its start and not its end.
    running = running_counts(marks.unionByName(orders), "account_id", span_number(F.col("at")),
                             [forward_micros(F.col("at")), (F.col("end") == 3).cast("int")], ["usd"])
    sums = (running.filter("end < 3").groupBy("account_id", "moved_at")
            .agg(*[F.max(F.when(F.col("end") == i, F.col("usd"))).alias(f"usd{i}") for i in range(3)]))

    first = m.live_orders.agg(F.min("order_date")).scalar()
    moved_on = F.col("moved_at").cast("date")
    complete = (moved_on >= F.date_add(first, days)) & (moved_on <= F.date_sub(m.as_of, days))
    return (moves.join(sums, ["account_id", "moved_at"])
            .select("account_id", "moved_at", "from_territory_id", "to_territory_id",
                    money(F.col("usd1") - F.col("usd0")).alias("before_usd"),
                    money(F.col("usd2") - F.col("usd1")).alias("after_usd"),
                    F.coalesce(complete, F.lit(False)).alias("is_complete")))


ACCOUNT_TERRITORY_MOVES_SQL = CLEANED_VIEWS + """
, placed AS (
  SELECT w.account_id, w.valid_from, r.territory_id
  FROM owner_intervals w JOIN sales_reps r ON w.rep_id = r.rep_id JOIN territories t ON r.territory_id = t.territory_id
),
moves AS (
  SELECT account_id, valid_from AS moved_at, lag(territory_id) OVER (PARTITION BY account_id ORDER BY valid_from) AS from_id,
         territory_id AS to_id
  FROM placed QUALIFY from_id <> to_id
),
bounds AS (SELECT min(order_date) AS first, max(order_date) AS last FROM live)
SELECT m.account_id, m.moved_at, m.from_id AS from_territory_id, m.to_id AS to_territory_id,
       CAST(coalesce(sum(o.amount_usd) FILTER (WHERE o.occurred_at < m.moved_at), 0) AS DECIMAL(18, 2)) AS before_usd,
       CAST(coalesce(sum(o.amount_usd) FILTER (WHERE o.occurred_at >= m.moved_at), 0) AS DECIMAL(18, 2)) AS after_usd,
       CAST(m.moved_at AS DATE) - b.first >= 180 AND b.last - CAST(m.moved_at AS DATE) >= 180 AS is_complete
FROM moves m CROSS JOIN bounds b
LEFT JOIN live o ON m.account_id = o.account_id AND o.occurred_at >= m.moved_at - INTERVAL 180 DAY
  AND o.occurred_at < m.moved_at + INTERVAL 180 DAY
GROUP BY ALL
"""
