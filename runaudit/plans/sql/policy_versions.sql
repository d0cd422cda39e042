-- Version, text-mode snapshot, SHA-256 and rule count of every policy document.
WITH n AS (
  SELECT policy_path, modified_at,
    replace(replace(policy_text, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS snap
  FROM policy_files
),
v AS (
  SELECT *,
    nullif(regexp_extract(snap, '(?m)^version:[ \t]*"?([^"\n]*?)"?[ \t]*$', 1), '') AS version,
    regexp_extract(snap, '(?ms)^semantics:[^\n]*\n[ \t]+instructions:[^\n]*\n((?:[ \t]+-[^\n]*\n)*)', 1) AS items
  FROM n
)
SELECT policy_path, version AS policy_version, sha256(snap) AS policy_hash, snap AS policy_snapshot,
  CAST(len(regexp_extract_all(items, '(?m)^[ \t]+-')) AS INTEGER) AS semantic_rules,
  coalesce(version = '1.1.0', false) AS active, modified_at AS created_at
FROM v
