-- Tokens holding '@' dropped.
SELECT msg_id, text,
       array_to_string(list_filter(string_split(rtrim(text, ' '), ' '), lambda t: NOT contains(t, '@')), ' ') AS result
FROM corpus
