-- Per handle and posting week (Monday start): labelled messages, positives, positive share.
WITH d AS (
  SELECT handle,
         date_trunc('week', CASE WHEN regexp_full_match(posted,
                 '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Z]{3} [0-9]{4}')
              THEN try_strptime(substr(posted, 5, 6) || ' ' || substr(posted, -4), '%b %d %Y')::DATE END)::DATE AS week,
         CASE WHEN regexp_full_match(regexp_replace(target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN CASE WHEN NOT starts_with(regexp_replace(target, '^\s+|\s+$', '', 'g'), '-')
                             AND regexp_matches(target, '[1-9]') THEN 1 ELSE 0 END END AS label
  FROM corpus)
SELECT handle, week, count(*) AS messages, count(*) FILTER (WHERE label = 1) AS positive,
       count(*) FILTER (WHERE label = 1) / count(*)::DOUBLE AS positive_share
FROM d WHERE label IS NOT NULL AND week IS NOT NULL GROUP BY handle, week
