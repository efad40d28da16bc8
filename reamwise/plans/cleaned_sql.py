"""The cleaned tables restated in SQL over the raw tables (DuckDB dialect).

Every reference statement in the report modules starts with ``CLEANED_VIEWS``,
a ``WITH`` list that rebuilds accepted order versions, current and live
orders, ``as_of``, the account dimension, ownership periods, clean visits,
valid responses and clean tickets from the raw tables alone.
"""

CLEANED_VIEWS = r"""
WITH accepted AS (
  SELECT DISTINCT order_id, version, account_id, occurred_at, received_at,
         lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
         standard_qty, gloss_qty, poster_qty, total_qty,
         standard_amt_usd, gloss_amt_usd, poster_amt_usd, total_amt_usd, notes
  FROM orders_feed
  WHERE account_id IS NOT NULL
    AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('placed', 'amended', 'cancelled')
    AND coalesce(standard_qty, 0) >= 0 AND coalesce(gloss_qty, 0) >= 0 AND coalesce(poster_qty, 0) >= 0
),
current_wide AS (
  SELECT *, CAST(occurred_at AS DATE) AS order_date,
         CAST(coalesce(standard_amt_usd, 0) + coalesce(gloss_amt_usd, 0) + coalesce(poster_amt_usd, 0)
              AS DECIMAL(18, 2)) AS amount_usd,
         status = 'cancelled' AS is_cancelled
  FROM accepted
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1
),
current_orders AS (
  SELECT order_id, account_id, order_date, occurred_at, received_at, version, status,
         CAST(coalesce(standard_qty, 0) AS INTEGER) AS standard_qty,
         CAST(coalesce(gloss_qty, 0) AS INTEGER) AS gloss_qty,
         CAST(coalesce(poster_qty, 0) AS INTEGER) AS poster_qty,
         CAST(coalesce(standard_qty, 0) + coalesce(gloss_qty, 0) + coalesce(poster_qty, 0) AS INTEGER) AS total_qty,
         amount_usd, is_cancelled
  FROM current_wide
),
live AS (SELECT * FROM current_orders WHERE NOT is_cancelled),
as_of_date AS (SELECT max(order_date) AS as_of FROM live),
order_lines AS (
  SELECT order_id, 'standard' AS paper_type, account_id, order_date, CAST(standard_qty AS INTEGER) AS qty,
         CAST(coalesce(standard_amt_usd, 0) AS DECIMAL(18, 2)) AS amount_usd
  FROM current_wide WHERE NOT is_cancelled AND standard_qty > 0
  UNION ALL
  SELECT order_id, 'gloss', account_id, order_date, CAST(gloss_qty AS INTEGER),
         CAST(coalesce(gloss_amt_usd, 0) AS DECIMAL(18, 2))
  FROM current_wide WHERE NOT is_cancelled AND gloss_qty > 0
  UNION ALL
  SELECT order_id, 'poster', account_id, order_date, CAST(poster_qty AS INTEGER),
         CAST(coalesce(poster_amt_usd, 0) AS DECIMAL(18, 2))
  FROM current_wide WHERE NOT is_cancelled AND poster_qty > 0
),
accounts_named AS (
  SELECT *, trim(regexp_replace(nfc_normalize(account_name), '\s+', ' ', 'g')) AS clean_name FROM accounts
),
accounts_dim AS (
  SELECT a.account_id, a.clean_name AS account_name,
         trim(regexp_replace(regexp_replace(lower(a.clean_name), '\p{P}', '', 'g'), '\s+', ' ', 'g')) AS name_key,
         a.industry, a.created_at, r.rep_id, t.territory_id, t.territory_name, a.latitude, a.longitude
  FROM accounts_named a
  LEFT JOIN sales_reps r ON a.rep_id = r.rep_id
  LEFT JOIN territories t ON r.territory_id = t.territory_id
),
owner_winners AS (
  SELECT account_id, valid_from, arg_max(rep_id, (rep_id, valid_to)) AS rep_id,
         arg_max(valid_to, (rep_id, valid_to)) AS valid_to
  FROM (SELECT DISTINCT * FROM account_owners) GROUP BY account_id, valid_from
),
owner_intervals AS (
  SELECT account_id, rep_id, valid_from, valid_to FROM (
    SELECT account_id, rep_id, valid_from,
           CASE WHEN valid_to IS NULL THEN nxt WHEN nxt IS NULL THEN valid_to ELSE least(valid_to, nxt) END AS valid_to
    FROM (SELECT *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS nxt FROM owner_winners))
  WHERE valid_to IS NULL OR valid_to > valid_from
),
clean_visits AS (
  SELECT visit_id, account_id, occurred_at, received_at, CAST(occurred_at AS DATE) AS visit_date,
         CASE WHEN lower(regexp_replace(channel, '^\s+|\s+$', '', 'g'))
                   IN ('direct', 'search', 'social', 'display', 'email', 'referral')
              THEN lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) ELSE 'unknown' END AS channel,
         page, query_string, device
  FROM web_visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at) = 1
),
responses_fixed AS (
  SELECT response_id, account_id, order_id, submitted_at,
         CASE WHEN nps_score BETWEEN 0 AND 10 THEN nps_score END AS nps_score,
         CASE WHEN csat BETWEEN 1 AND 5 THEN csat END AS csat,
         nullif(regexp_replace(nfc_normalize(comment), '^\s+|\s+$', '', 'g'), '') AS comment,
         survey_channel
  FROM survey_responses
),
valid_responses AS (
  SELECT * FROM responses_fixed WHERE order_id IS NULL
  UNION ALL
  SELECT * FROM (
    SELECT * FROM responses_fixed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY submitted_at DESC, response_id DESC) = 1)
),
clean_tickets AS (
  SELECT ticket_id, account_id, order_id, assignee_rep_id, opened_at, first_response_at, closed_at,
         status, priority, category, regexp_replace(subject, '^\s+|\s+$', '', 'g') AS subject,
         closed_at IS NULL AS is_open,
         coalesce(closed_at < opened_at, false) OR coalesce(first_response_at < opened_at, false)
           OR coalesce(first_response_at > closed_at, false) AS invalid
  FROM support_tickets
),
clean_tickets_h AS (
  SELECT *,
    CASE WHEN NOT invalid THEN (epoch_us(first_response_at) - epoch_us(opened_at)) / 3600000000.0 END AS response_hours,
    CASE WHEN NOT invalid THEN (epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0 END AS resolution_hours
  FROM clean_tickets
)
"""

# The ingested tables themselves, in their documented column order.
ACCEPTED_VERSIONS_SQL = CLEANED_VIEWS + """
SELECT order_id, version, account_id, occurred_at, received_at, status, standard_qty, gloss_qty, poster_qty,
       total_qty, standard_amt_usd, gloss_amt_usd, poster_amt_usd, total_amt_usd, notes
FROM accepted
"""

CLEAN_VISITS_SQL = CLEANED_VIEWS + """
SELECT visit_id, account_id, occurred_at, received_at, visit_date, channel, page, query_string, device
FROM clean_visits
"""

VALID_RESPONSES_SQL = CLEANED_VIEWS + """
SELECT response_id, account_id, order_id, submitted_at, nps_score, csat, comment, survey_channel
FROM valid_responses
"""

CLEAN_TICKETS_SQL = CLEANED_VIEWS + """
SELECT ticket_id, account_id, order_id, assignee_rep_id, opened_at, first_response_at, closed_at, status,
       priority, category, subject, is_open, invalid, response_hours, resolution_hours
FROM clean_tickets_h
"""
