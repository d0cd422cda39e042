-- Daily model call counts kept live by the usage stream.
SELECT CAST(replied_at AS DATE) AS day, count(*) AS calls, count(*) FILTER (WHERE error IS NOT NULL) AS failed_calls,
  count(*) FILTER (WHERE reply = '') AS empty_replies
FROM model_replies GROUP BY ALL
