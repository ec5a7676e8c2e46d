-- Window summaries of all cards by the lag route: every transaction copied
-- into its 20 windows, the previous amount taken with LAG inside each window
-- (the first one against 0), then plain aggregates.  DuckDB dialect, over a
-- view named card_txns.
WITH t AS (
  SELECT seq, any_value(card_id) AS card_id, any_value(transaction_value) AS transaction_value,
         any_value(ts) AS ts
  FROM card_txns GROUP BY seq
),
x AS (
  SELECT t.*, CAST(transaction_value AS FLOAT) AS amount,
         (epoch_us(ts) - (epoch_us(ts) % 30000000)) - j * 30000000 AS ws
  FROM t, range(0, 20) r(j)
),
o AS (
  SELECT *,
         LAG(amount, 1, CAST(0 AS FLOAT)) OVER (PARTITION BY ws ORDER BY ts, seq) AS prev,
         ROW_NUMBER() OVER (PARTITION BY ws ORDER BY ts DESC, seq DESC) AS from_end
  FROM x
)
SELECT to_timestamp(ws / 1000000) AS window_start,
       to_timestamp((ws + 600000000) / 1000000) AS window_end,
       count(*) AS n,
       sum(CAST(amount AS DOUBLE)) AS total,
       sum(CAST(amount AS DOUBLE)) / count(*) AS mean,
       sum(power(CAST(amount - prev AS DOUBLE), 2)) AS ssd,
       sqrt(sum(power(CAST(amount - prev AS DOUBLE), 2)) / count(*)) AS sigma,
       max(CASE WHEN from_end = 1 THEN seq END) AS last_seq,
       max(CASE WHEN from_end = 1 THEN card_id END) AS last_card_id,
       max(CASE WHEN from_end = 1 THEN amount END) AS last_amount
FROM o
GROUP BY ws
