-- Runs of spaces reduced to one space.
SELECT msg_id, text, regexp_replace(text, ' {2,}', ' ', 'g') AS result FROM corpus
