-- Documented detector per card (m = 10, k = 2) by plain window frames over
-- the ten preceding rows; population sigma from exact integer sums.  DuckDB
-- dialect, over a view named card_txns.
WITH t AS (
  SELECT seq, any_value(card_id) AS card_id, any_value(ts) AS ts,
         any_value(transaction_value) AS transaction_value
  FROM card_txns GROUP BY seq
),
w AS (
  SELECT *,
         count(*) OVER f AS c,
         sum(CAST(transaction_value AS HUGEINT)) OVER f AS s1,
         sum(CAST(transaction_value AS HUGEINT) * transaction_value) OVER f AS s2
  FROM t
  WINDOW f AS (PARTITION BY card_id ORDER BY ts, seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
),
s AS (
  SELECT seq, card_id, ts, transaction_value,
         CASE WHEN c = 10 THEN CAST(s1 AS DOUBLE) / 10 END AS trailing_mean,
         CASE WHEN c = 10 THEN sqrt(CAST(10 * s2 - s1 * s1 AS DOUBLE)) / 10 END AS trailing_sigma
  FROM w
)
SELECT seq, card_id, ts, transaction_value, trailing_mean, trailing_sigma,
       trailing_mean - 2 * trailing_sigma AS lower,
       trailing_mean + 2 * trailing_sigma AS upper,
       CASE WHEN trailing_mean IS NULL THEN NULL
            WHEN transaction_value BETWEEN trailing_mean - 2 * trailing_sigma
                                       AND trailing_mean + 2 * trailing_sigma THEN CAST(0.2 AS DOUBLE)
            ELSE CAST(0.8 AS DOUBLE) END AS esf,
       CASE WHEN trailing_mean IS NOT NULL
             AND NOT (transaction_value BETWEEN trailing_mean - 2 * trailing_sigma
                                            AND trailing_mean + 2 * trailing_sigma) THEN 1 ELSE 0 END AS alarm
FROM s
