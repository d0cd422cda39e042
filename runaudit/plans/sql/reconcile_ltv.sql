-- Customers whose written LTV differs from the net revenue of the run's input.
WITH e AS (
  SELECT source_run_id, customer_id, sum(round(amount * 100)::BIGINT) / 100.0 AS expected_ltv
  FROM customer_events WHERE customer_id IS NOT NULL GROUP BY ALL
),
w AS (SELECT source_run_id, customer_id, sum(ltv) AS written_ltv FROM customer_ltv WHERE customer_id IS NOT NULL GROUP BY ALL),
j AS (
  SELECT coalesce(e.source_run_id, w.source_run_id) AS source_run_id, coalesce(e.customer_id, w.customer_id) AS customer_id,
    e.expected_ltv, w.written_ltv, e.customer_id IS NOT NULL AS has_in, w.customer_id IS NOT NULL AS has_out
  FROM e FULL JOIN w ON e.source_run_id = w.source_run_id AND e.customer_id = w.customer_id
)
SELECT source_run_id, customer_id, expected_ltv, written_ltv, written_ltv - expected_ltv AS difference,
  CASE WHEN NOT has_out THEN 'missing_output' WHEN NOT has_in THEN 'extra_output' ELSE 'value_mismatch' END AS status
FROM j
WHERE NOT has_in OR NOT has_out OR ((expected_ltv IS NULL) <> (written_ltv IS NULL))
   OR coalesce(isnan(written_ltv), false) OR coalesce(isnan(expected_ltv), false)
   OR coalesce(abs(written_ltv - expected_ltv) > 0.005, false)
