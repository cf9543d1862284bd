-- The cleaner without the stop-word step.
WITH rules AS (
  SELECT list({'p': '[^A-Za-z]\Q' || rule_key || '\E[^A-Za-z]', 't': ' ' || replacement || ' '}
              ORDER BY CASE kind WHEN 'contraction' THEN 0 WHEN 'emoticon' THEN 1 WHEN 'slang' THEN 2 ELSE 3 END,
                       length(rule_key) DESC, rule_key) AS rs
  FROM (SELECT DISTINCT ON (rule_key) kind, rule_key, replacement FROM lexicon ))
SELECT c.msg_id, c.text, regexp_replace(array_to_string(list_filter(string_split(rtrim(regexp_replace(regexp_replace(regexp_replace(array_to_string(list_filter(string_split(rtrim(list_reduce(rules.rs, lambda acc, r: regexp_replace(acc, r.p, r.t, 'g'), lower(c.text)), ' '), ' '), lambda t: NOT (regexp_full_match(t, '(?s)((https?|ftp|smtp)://)?(www.)?[a-z0-9]+\.[a-z]+(/[a-zA-Z0-9#]+/?)*'))), ' '), '[!"#$%&''()*+,./:;<=>?\[\\\]^_`{|}~]', ' ', 'g'), '\p{Nd}', '', 'g'), ' {2,}', ' ', 'g'), ' '), ' '), lambda t: NOT (contains(t, '@'))), ' '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS result
FROM corpus c, rules
