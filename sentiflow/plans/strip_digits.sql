-- Every Unicode decimal digit deleted.
SELECT msg_id, text, regexp_replace(text, '\p{Nd}', '', 'g') AS result FROM corpus
