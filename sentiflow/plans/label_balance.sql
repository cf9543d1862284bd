-- Rows per parsed class, unusable labels included.
WITH l AS (
  SELECT msg_id,
         CASE WHEN regexp_full_match(regexp_replace(target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN CASE WHEN NOT starts_with(regexp_replace(target, '^\s+|\s+$', '', 'g'), '-')
                             AND regexp_matches(target, '[1-9]') THEN 1 ELSE 0 END
         END::INTEGER AS label
  FROM corpus)
SELECT label, count(*) AS n, count(DISTINCT msg_id) AS distinct_ids,
       count(*) / (SELECT count(*) FROM corpus)::DOUBLE AS share
FROM l GROUP BY label
