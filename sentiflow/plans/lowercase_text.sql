-- Every message lower-cased.
SELECT msg_id, text, lower(text) AS result FROM corpus
