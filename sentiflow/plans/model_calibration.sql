-- Per probability model and score decile: pairs, mean score, positive rate.
WITH p AS (
  SELECT s.model, s.score,
         CASE WHEN regexp_full_match(regexp_replace(h.target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN CASE WHEN NOT starts_with(regexp_replace(h.target, '^\s+|\s+$', '', 'g'), '-')
                             AND regexp_matches(h.target, '[1-9]') THEN 1.0 ELSE 0.0 END END::DOUBLE AS label
  FROM holdout_scores s JOIN holdout h USING (line_no))
SELECT model, least(floor(score * 10), 9)::INTEGER AS bin, count(*) AS pairs,
       avg(score) AS mean_score, avg(label) AS positive_rate
FROM p WHERE score IS NOT NULL AND label IS NOT NULL AND model <> 'linear_svc'
GROUP BY ALL
