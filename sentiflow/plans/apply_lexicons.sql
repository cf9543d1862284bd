-- Lower-case, then contractions, emoticons and slang.
WITH rules AS (
  SELECT list({'p': '[^A-Za-z]\Q' || rule_key || '\E[^A-Za-z]', 't': ' ' || replacement || ' '}
              ORDER BY CASE kind WHEN 'contraction' THEN 0 WHEN 'emoticon' THEN 1 WHEN 'slang' THEN 2 ELSE 3 END,
                       length(rule_key) DESC, rule_key) AS rs
  FROM (SELECT DISTINCT ON (rule_key) kind, rule_key, replacement FROM lexicon ))
SELECT c.msg_id, c.text, list_reduce(rules.rs, lambda acc, r: regexp_replace(acc, r.p, r.t, 'g'), lower(c.text)) AS result
FROM corpus c, rules
