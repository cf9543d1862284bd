-- Distinct export rows (nulls equal) with their number of copies.
SELECT target, msg_id, posted, flag, handle, text, count(*) AS copies
FROM corpus GROUP BY ALL
