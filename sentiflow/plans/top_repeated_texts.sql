-- The 100 texts posted most often, ties by text.
WITH c AS (
  SELECT text, count(*) AS rows, count(DISTINCT msg_id) AS ids, count(DISTINCT handle) AS handles
  FROM corpus WHERE text IS NOT NULL GROUP BY text)
SELECT row_number() OVER (ORDER BY rows DESC, text)::INTEGER AS rank, text, rows, ids, handles
FROM c ORDER BY rows DESC, text LIMIT 100
