-- Daily model calls, failures, empty replies and latency figures.
SELECT CAST(replied_at AS DATE) AS day, count(*) AS calls, count(*) FILTER (WHERE error IS NOT NULL) AS failed_calls,
  count(*) FILTER (WHERE reply = '') AS empty_replies, avg(latency_ms) AS mean_latency_ms,
  CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95_latency_ms, max(latency_ms) AS max_latency_ms
FROM model_replies GROUP BY ALL
