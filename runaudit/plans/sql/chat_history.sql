-- Prior turns sent with each open chat question.
WITH t AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns),
q AS (SELECT conv_id, max(turn) AS qt FROM t GROUP BY conv_id),
open AS (SELECT q.* FROM q JOIN t ON t.conv_id = q.conv_id AND t.turn = q.qt WHERE t.role = 'user'),
prior AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.conv_id ORDER BY t.turn DESC) AS rn
  FROM t JOIN open o ON o.conv_id = t.conv_id AND t.turn < o.qt
)
SELECT conv_id, turn, role, coalesce(substring(content, 1, 2000), '') AS content
FROM prior WHERE rn <= 6 AND role IN ('user', 'assistant')
