"""Surveys that were really sent, and what support does to satisfaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reamwise.functions.calendar import month_start
from reamwise.functions.measures import ratio
from reamwise.functions.scores import is_detractor, is_promoter, nps_value
from reamwise.model import Model
from reamwise.operators.quantiles import exact_percentiles
from reamwise.operators.sequences import carry_forward, forward_micros, span_number
from reamwise.plans.cleaned_sql import CLEANED_VIEWS
from reamwise.plans.satisfaction import SLA_HOURS

#: Hours within which a ticket should get its first response.
RESPONSE_HOURS = {"urgent": 1, "high": 4, "normal": 12, "low": 24}


def _hours(targets: dict[str, int]):
    """The target of the row's priority, NULL for priorities without one."""
    return F.create_map(*[x for k, v in targets.items() for x in (F.lit(k), F.lit(float(v)))])[F.col("priority")]


def survey_invitation_funnel(m: Model) -> DataFrame:
    """Orders surveyed, answered and reminded, per month and channel of the first invitation that arrived.

    The answer is the first response about the order at or after that invitation.
    An order counts as reminded if its second invitation went out before the
    answer; later ones cannot change that, so two invitations per order are enough.
    """
    turn = F.row_number().over(Window.partitionBy("order_id").orderBy("sent_at", "invitation_id"))
    invited = (m.raw("survey_invitations").filter(~F.col("bounced")).withColumn("turn", turn).filter("turn <= 2")
               .groupBy("order_id")
               .agg(F.max(F.when(F.col("turn") == 1, F.col("sent_at"))).alias("first_at"),
                    F.max(F.when(F.col("turn") == 1, F.col("survey_channel"))).alias("survey_channel"),
                    F.max(F.when(F.col("turn") == 2, F.col("sent_at"))).alias("reminded_at")))
    answers = (m.raw("survey_responses").select("order_id", "submitted_at").join(invited.select("order_id", "first_at"), "order_id")
               .filter("submitted_at >= first_at").groupBy("order_id").agg(F.min("submitted_at").alias("answered_at")))
    reminded = F.col("reminded_at").isNotNull() & (F.col("answered_at").isNull() | (F.col("reminded_at") < F.col("answered_at")))
    return (invited.join(answers, "order_id", "left")
            .groupBy(month_start(F.col("first_at")).alias("month"), "survey_channel")
            .agg(F.count("*").alias("n_invited"), F.count("answered_at").alias("n_answered"),
                 F.count_if(reminded).alias("n_reminded"),
                 F.count_if(reminded & F.col("answered_at").isNotNull()).alias("n_answered_reminded"))
            .select("month", "survey_channel", "n_invited", "n_answered", ratio("n_answered", "n_invited").alias("response_rate"),
                    "n_reminded", "n_answered_reminded"))


SURVEY_INVITATION_FUNNEL_SQL = """
WITH sent AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY sent_at, invitation_id) AS turn
  FROM survey_invitations WHERE NOT bounced
),
first AS (SELECT * FROM sent WHERE turn = 1),
answered AS (
  SELECT f.order_id, min(r.submitted_at) AS answered_at
  FROM first f JOIN survey_responses r ON f.order_id = r.order_id AND r.submitted_at >= f.sent_at GROUP BY 1
),
orders AS (
  SELECT f.order_id, f.sent_at, f.survey_channel, a.answered_at,
         EXISTS (SELECT 1 FROM sent s WHERE s.order_id = f.order_id AND s.turn > 1
                 AND (a.answered_at IS NULL OR s.sent_at < a.answered_at)) AS reminded
  FROM first f LEFT JOIN answered a ON f.order_id = a.order_id
)
SELECT CAST(date_trunc('month', sent_at) AS DATE) AS month, survey_channel, count(*) AS n_invited,
       count(answered_at) AS n_answered, CAST(count(answered_at) AS DOUBLE) / count(*) AS response_rate,
       count(*) FILTER (WHERE reminded) AS n_reminded,
       count(*) FILTER (WHERE reminded AND answered_at IS NOT NULL) AS n_answered_reminded
FROM orders GROUP BY 1, 2
"""


def nps_after_support(m: Model, days: int = 90) -> DataFrame:
    """Satisfaction of customers by how their latest ticket in the ``days`` before the answer went.

    The latest valid ticket of each account is carried forward along time to the
    responses after it, so tickets and responses are never paired.
    """
    ticket = F.struct("opened_at", "closed_at", "resolution_hours", "priority")
    tickets = (m.clean_tickets.filter(~F.col("invalid"))
               .select("account_id", F.col("opened_at").alias("at"), F.lit(0).alias("turn"), F.col("ticket_id").alias("id"),
                       ticket.alias("ticket"), F.lit(None).cast("int").alias("nps_score"), F.lit(None).cast("int").alias("csat")))
    scored = (m.valid_responses.filter(F.col("nps_score").isNotNull())
              .select("account_id", F.col("submitted_at").alias("at"), F.lit(1).alias("turn"), F.col("response_id").alias("id"),
                      F.lit(None).cast(tickets.schema["ticket"].dataType).alias("ticket"), "nps_score", "csat"))
    order = [forward_micros(F.col("at")), F.col("turn"), F.col("id")]
    met = carry_forward(tickets.unionByName(scored), "account_id", span_number(F.col("at")), order, "ticket", "latest").filter("turn = 1")
    recent = F.coalesce(F.col("latest.opened_at") >= F.col("at") - F.make_dt_interval(F.lit(days)), F.lit(False))
    closed, target = F.col("latest.closed_at"), _hours(SLA_HOURS)
    experience = (F.when(~recent, "no_ticket").when(closed.isNull() | (closed > F.col("at")), "unresolved")
                  .when(F.col("latest.resolution_hours") <= target, "in_time").otherwise("late"))
    return (met.withColumn("priority", F.col("latest.priority")).groupBy(experience.alias("experience"))
            .agg(F.count("*").alias("n_responses"), F.count_if(is_promoter(F.col("nps_score"))).alias("p"),
                 F.count_if(is_detractor(F.col("nps_score"))).alias("d"), F.avg("csat").alias("avg_csat"))
            .select("experience", "n_responses", nps_value(F.col("p"), F.col("d"), F.col("n_responses")).alias("nps"), "avg_csat"))


NPS_AFTER_SUPPORT_SQL = CLEANED_VIEWS + """
, met AS (
  SELECT r.response_id, r.submitted_at, r.nps_score, r.csat, t.ticket_id, t.closed_at, t.resolution_hours,
         CASE t.priority WHEN 'urgent' THEN 4 WHEN 'high' THEN 24 WHEN 'normal' THEN 72 WHEN 'low' THEN 120 END AS sla
  FROM valid_responses r LEFT JOIN clean_tickets_h t ON r.account_id = t.account_id AND NOT t.invalid
    AND t.opened_at >= r.submitted_at - INTERVAL 90 DAY AND t.opened_at <= r.submitted_at
  WHERE r.nps_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.response_id ORDER BY t.opened_at DESC, t.ticket_id DESC) = 1
)
SELECT CASE WHEN ticket_id IS NULL THEN 'no_ticket' WHEN closed_at IS NULL OR closed_at > submitted_at THEN 'unresolved'
            WHEN resolution_hours <= sla THEN 'in_time' ELSE 'late' END AS experience,
       count(*) AS n_responses,
       100.0 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6)) / count(*) AS nps,
       avg(csat) AS avg_csat
FROM met GROUP BY 1
"""


def ticket_first_response_sla(m: Model) -> DataFrame:
    """Speed of the first response per priority against its target, next to compliance with the resolution target.

    An unanswered ticket counts against the rate only once its target has passed,
    seen from the latest time at which a ticket was opened.
    """
    now = m.raw("support_tickets").agg(F.max("opened_at")).scalar()
    tickets = m.clean_tickets.filter(~F.col("invalid"))
    answered, target = F.col("first_response_at").isNotNull(), _hours(RESPONSE_HOURS)
    due = F.col("opened_at") + F.make_dt_interval(hours=target.cast("int"))
    resolved = F.col("closed_at").isNotNull()
    counts = tickets.groupBy("priority").agg(
        F.count("*").alias("n_tickets"), F.count_if(answered).alias("n_answered"),
        F.count_if(answered & (F.col("response_hours") <= target)).alias("n_in_time"),
        F.count_if(~answered & (due < now)).alias("n_overdue"), F.count_if(resolved).alias("n_resolved"),
        F.count_if(resolved & (F.col("resolution_hours") <= _hours(SLA_HOURS))).alias("n_within"))
    speed = exact_percentiles(tickets.filter(answered), ["priority"], "response_hours",
                              {"p50_response_hours": 0.5, "p90_response_hours": 0.9})
    has_target = F.col("priority").isin(*RESPONSE_HOURS)
    return (counts.join(speed, "priority", "left")
            .select("priority", "n_tickets", "n_answered", "n_in_time", "n_overdue",
                    F.when(has_target, ratio("n_in_time", F.col("n_answered") + F.col("n_overdue"))).alias("response_sla_rate"),
                    "p50_response_hours", "p90_response_hours", ratio("n_within", "n_resolved").alias("resolution_sla_rate")))


TICKET_FIRST_RESPONSE_SLA_SQL = CLEANED_VIEWS + """
, t AS (
  SELECT *, CASE priority WHEN 'urgent' THEN 1 WHEN 'high' THEN 4 WHEN 'normal' THEN 12 WHEN 'low' THEN 24 END AS target,
         CASE priority WHEN 'urgent' THEN 4 WHEN 'high' THEN 24 WHEN 'normal' THEN 72 WHEN 'low' THEN 120 END AS sla,
         (SELECT max(opened_at) FROM support_tickets) AS now
  FROM clean_tickets_h WHERE NOT invalid
),
counts AS (
  SELECT priority, any_value(target) AS target, count(*) AS n_tickets, count(first_response_at) AS n_answered,
         count(*) FILTER (WHERE response_hours <= target) AS n_in_time,
         count(*) FILTER (WHERE first_response_at IS NULL AND opened_at + to_hours(target) < now) AS n_overdue,
         quantile_cont(response_hours, 0.5) AS p50_response_hours, quantile_cont(response_hours, 0.9) AS p90_response_hours,
         CAST(count(*) FILTER (WHERE resolution_hours <= sla) AS DOUBLE) / nullif(count(closed_at), 0) AS resolution_sla_rate
  FROM t GROUP BY priority
)
SELECT priority, n_tickets, n_answered, n_in_time, n_overdue,
       CASE WHEN target IS NOT NULL THEN CAST(n_in_time AS DOUBLE) / nullif(n_answered + n_overdue, 0) END AS response_sla_rate,
       p50_response_hours, p90_response_hours, resolution_sla_rate
FROM counts
"""
