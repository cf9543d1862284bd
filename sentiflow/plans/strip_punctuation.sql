-- ASCII punctuation except '-' and '@' becomes a space.
SELECT msg_id, text, regexp_replace(text, '[!"#$%&''()*+,./:;<=>?\[\\\]^_`{|}~]', ' ', 'g') AS result
FROM corpus
