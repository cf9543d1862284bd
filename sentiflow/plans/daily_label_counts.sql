-- Rows per posting day (as written in the export date text) and parsed class.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(posted,
                 '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Z]{3} [0-9]{4}')
              THEN try_strptime(substr(posted, 5, 6) || ' ' || substr(posted, -4), '%b %d %Y')::DATE END AS day,
         CASE WHEN regexp_full_match(regexp_replace(target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN CASE WHEN NOT starts_with(regexp_replace(target, '^\s+|\s+$', '', 'g'), '-')
                             AND regexp_matches(target, '[1-9]') THEN 1 ELSE 0 END
         END::INTEGER AS label
  FROM corpus)
SELECT day, label, count(*) AS n FROM d GROUP BY day, label
