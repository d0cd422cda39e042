-- The proposed unified diff of every reply, split into header, removed lines and context count.
WITH t AS (
  SELECT *, strpos(reply, '<DIFF>') AS ds, strpos(reply, '</DIFF>') AS de FROM model_replies
),
b AS (
  SELECT *, CASE WHEN ds > 0 AND ds < de
                 THEN regexp_replace(substr(reply, ds + 6, de - ds - 6), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')
                 ELSE '' END AS body
  FROM t
),
f AS (
  SELECT *, starts_with(body, '```') AS fenced, starts_with(body, '```') AND strpos(body, chr(10)) = 0 AS fence_error
  FROM b
),
d AS (
  SELECT source_run_id, prompt_hash, replied_at, fence_error,
    CASE WHEN fence_error THEN ''
         WHEN fenced THEN regexp_replace(
           CASE WHEN strpos(substr(body, strpos(body, chr(10)) + 1), '```') > 0
                THEN regexp_extract(substr(body, strpos(body, chr(10)) + 1), '(?s)^(.*)```', 1)
                ELSE substr(body, strpos(body, chr(10)) + 1) END,
           '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g')
         ELSE body END AS diff
  FROM f
),
l AS (SELECT *, string_split_regex(diff, '\r\n|\r|\n') AS lines FROM d)
SELECT source_run_id, prompt_hash, replied_at, diff, fence_error,
  array_to_string(lines[1:2], chr(10)) AS header,
  list_transform(list_filter(lines, lambda x: starts_with(x, '-') AND NOT starts_with(x, '---')),
                 lambda x: substr(x, 2)) AS removed_lines,
  CAST(len(list_filter(lines, lambda x: starts_with(x, ' '))) AS INTEGER) AS context_count,
  strpos(diff, chr(10) || '@@') > 0 AS has_hunk
FROM l
