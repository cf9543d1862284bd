-- Message ids labelled both positive and negative.
WITH l AS (
  SELECT msg_id,
         CASE WHEN regexp_full_match(regexp_replace(target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN CASE WHEN NOT starts_with(regexp_replace(target, '^\s+|\s+$', '', 'g'), '-')
                             AND regexp_matches(target, '[1-9]') THEN 1 ELSE 0 END
         END AS label
  FROM corpus WHERE msg_id IS NOT NULL)
SELECT msg_id, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_positive,
       count(*) FILTER (WHERE label = 0) AS n_negative
FROM l WHERE label IS NOT NULL GROUP BY msg_id
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
