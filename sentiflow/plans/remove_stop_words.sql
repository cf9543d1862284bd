-- Tokens on the message stop list (exact case) dropped.
WITH sw AS (SELECT list(word) AS words FROM stop_words WHERE list = 'message')
SELECT msg_id, text,
       array_to_string(list_filter(string_split(rtrim(text, ' '), ' '), lambda t: NOT list_contains(sw.words, t)), ' ') AS result
FROM corpus, sw
