-- Semantic verdict and finding of every stored model reply.
-- A tag's body exists when its first opening tag starts before its first closing tag;
-- bodies are stripped of Unicode whitespace.
WITH t AS (
  SELECT *,
    strpos(reply, '<SEMANTIC_VERDICT>') AS vs, strpos(reply, '</SEMANTIC_VERDICT>') AS ve,
    strpos(reply, '<SEMANTIC_FINDING>') AS fs, strpos(reply, '</SEMANTIC_FINDING>') AS fe
  FROM model_replies
)
SELECT source_run_id, prompt_hash, replied_at,
  CASE WHEN vs > 0 AND vs < ve
       THEN upper(regexp_replace(substr(reply, vs + 18, ve - vs - 18), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'))
       ELSE 'UNKNOWN' END AS semantic_verdict,
  CASE WHEN fs > 0 AND fs < fe
       THEN substr(regexp_replace(substr(reply, fs + 18, fe - fs - 18), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'), 1, 2000)
       ELSE '' END AS semantic_finding,
  error IS NOT NULL AS call_failed
FROM t
