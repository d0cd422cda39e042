-- Console registry commands checked in seq order against the registry left by earlier accepted ones.
-- Only two facts depend on earlier commands: whether the job is registered (an earlier valid register),
-- and, for a job the caller cannot see, whether an earlier accepted patch disabled it.
WITH vis AS (SELECT job_id, coalesce(job_name, 'Job ' || job_id) AS visible_name FROM jobs),
init AS (SELECT job_id, enabled AS init_enabled_raw, job_name AS init_name, policy_version AS init_version FROM watched_jobs),
c AS (
  SELECT r.*, v.visible_name, v.job_id IS NOT NULL AS visible, i.job_id IS NOT NULL AS in_registry,
    coalesce(i.init_enabled_raw, false) AS init_enabled, i.init_enabled_raw, i.init_name, i.init_version,
    regexp_replace(coalesce(r.policy_version, '1.1.0'), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS reg_version,
    regexp_replace(r.policy_version, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS given,
    substr(coalesce(nullif(r.email, ''), nullif(r.user_name, ''), 'app-service-principal'), 1, 255) AS actor
  FROM registry_commands r LEFT JOIN vis v USING (job_id) LEFT JOIN init i USING (job_id)
),
d AS (
  SELECT *,
    CASE WHEN job_id <= 0 THEN 'invalid_job_id'
         WHEN NOT regexp_full_match(reg_version, '[A-Za-z0-9][A-Za-z0-9._-]{0,31}') THEN 'invalid_policy_version'
         WHEN NOT visible THEN 'job_not_visible' END AS reg_reason,
    enabled IS NULL AND policy_version IS NULL AS empty,
    policy_version IS NOT NULL AND NOT coalesce(regexp_full_match(given, '[A-Za-z0-9][A-Za-z0-9._-]{0,31}'), false) AS bad_version
  FROM c
),
e AS (
  SELECT *, kind = 'register' AND reg_reason IS NULL AS reg_ok,
    kind = 'patch' AND NOT empty AND NOT bad_version AND in_registry AND coalesce(enabled = false, false) AS disables
  FROM d
),
f AS (
  SELECT *,
    in_registry OR coalesce(bool_or(reg_ok) OVER (PARTITION BY job_id ORDER BY seq
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
      AS registered_before,
    coalesce(bool_or(disables) OVER (PARTITION BY job_id ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS disabled_before
  FROM e
),
decided AS (
  SELECT *,
    CASE WHEN kind = 'register' THEN reg_reason
         WHEN kind = 'patch' THEN
           CASE WHEN empty THEN 'empty_patch' WHEN NOT registered_before THEN 'not_registered'
                WHEN bad_version THEN 'invalid_policy_version'
                WHEN coalesce(enabled, init_enabled AND NOT disabled_before) AND NOT visible THEN 'job_not_visible'
           END
         ELSE 'unknown_command' END AS reject_reason
  FROM f
)
SELECT seq, job_id, kind, reject_reason IS NULL AS accepted, reject_reason FROM decided
