-- Messages per handle (null is its own group) and their label mix.
WITH l AS (
  SELECT handle, text,
         CASE WHEN regexp_full_match(regexp_replace(target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN CASE WHEN NOT starts_with(regexp_replace(target, '^\s+|\s+$', '', 'g'), '-')
                             AND regexp_matches(target, '[1-9]') THEN 1 ELSE 0 END
         END AS label
  FROM corpus)
SELECT handle, count(*) AS messages, count(DISTINCT text) AS distinct_texts,
       count(*) FILTER (WHERE label = 1) AS positive, count(*) FILTER (WHERE label = 0) AS negative,
       count(*) / (SELECT count(*) FROM corpus)::DOUBLE AS share
FROM l GROUP BY handle
