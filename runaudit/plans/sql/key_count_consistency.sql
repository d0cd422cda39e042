-- Input and output customer sets per LTV run.
WITH i AS (SELECT DISTINCT source_run_id, customer_id FROM customer_events WHERE customer_id IS NOT NULL),
o AS (SELECT DISTINCT source_run_id, customer_id FROM customer_ltv WHERE customer_id IS NOT NULL),
r AS (SELECT source_run_id FROM customer_events UNION SELECT source_run_id FROM customer_ltv),
c AS (
  SELECT r.source_run_id,
    (SELECT count(*) FROM i WHERE i.source_run_id = r.source_run_id) AS input_keys,
    (SELECT count(*) FROM o WHERE o.source_run_id = r.source_run_id) AS output_keys,
    (SELECT count(*) FROM i WHERE i.source_run_id = r.source_run_id
       AND NOT EXISTS (SELECT 1 FROM o WHERE o.source_run_id = i.source_run_id AND o.customer_id = i.customer_id)) AS missing_keys,
    (SELECT count(*) FROM o WHERE o.source_run_id = r.source_run_id
       AND NOT EXISTS (SELECT 1 FROM i WHERE i.source_run_id = o.source_run_id AND i.customer_id = o.customer_id)) AS extra_keys
  FROM r
)
SELECT *, missing_keys = 0 AND extra_keys = 0 AS consistent FROM c
