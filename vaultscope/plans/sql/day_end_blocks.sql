WITH d AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS date, max(block) AS block, arg_max(ts, block) AS ts FROM blocks GROUP BY 1
)
SELECT date, block, ts FROM d WHERE date < (SELECT max(date) FROM d)
