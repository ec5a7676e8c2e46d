-- Per card and UTC day: count, total, extremes, mean, population sd and
-- refunds of the distinct transactions.  DuckDB dialect, view card_txns.
WITH t AS (
  SELECT seq, any_value(card_id) AS card_id, any_value(ts) AS ts,
         any_value(transaction_value) AS transaction_value
  FROM card_txns GROUP BY seq
)
SELECT card_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS txns,
       CAST(sum(transaction_value) AS BIGINT) AS total,
       min(transaction_value) AS min_value, max(transaction_value) AS max_value,
       avg(transaction_value) AS mean_value,
       sqrt(CAST(count(*) * sum(CAST(transaction_value AS HUGEINT) * transaction_value)
                 - sum(CAST(transaction_value AS HUGEINT)) * sum(CAST(transaction_value AS HUGEINT)) AS DOUBLE)) / count(*) AS sd_value,
       count(*) FILTER (WHERE transaction_value < 0) AS refunds
FROM t
GROUP BY 1, 2
