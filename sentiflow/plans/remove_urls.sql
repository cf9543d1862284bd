-- Tokens that are wholly a simple web address dropped.
SELECT msg_id, text,
       array_to_string(list_filter(string_split(rtrim(text, ' '), ' '),
         lambda t: NOT regexp_full_match(t, '(?s)((https?|ftp|smtp)://)?(www.)?[a-z0-9]+\.[a-z]+(/[a-zA-Z0-9#]+/?)*')), ' ') AS result
FROM corpus
