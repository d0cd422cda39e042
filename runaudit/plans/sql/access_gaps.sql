-- Watched jobs that are not visible, and notebooks of their current definitions without exported content.
SELECT DISTINCT job_id, 'CAN_VIEW' AS permission, NULL::VARCHAR AS source_path, NULL::VARCHAR AS error
FROM watched_jobs w WHERE NOT EXISTS (FROM jobs j WHERE j.job_id = w.job_id)
UNION ALL
SELECT t.job_id, 'CAN_READ', t.source_path, max(f.error)
FROM run_tasks t LEFT JOIN source_files f ON f.source_path = t.source_path
WHERE t.run_id IS NULL AND t.source_path IS NOT NULL AND t.job_id IN (SELECT job_id FROM watched_jobs)
GROUP BY t.job_id, t.source_path HAVING count(f.content) = 0
