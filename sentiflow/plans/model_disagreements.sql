-- Hold-out lines on which the stored models disagree.
WITH d AS (SELECT DISTINCT line_no, model, prediction FROM holdout_scores WHERE prediction IS NOT NULL),
v AS (SELECT line_no, count(*) FILTER (WHERE prediction = 1.0)::INTEGER AS positive_models,
             count(*) FILTER (WHERE prediction = 0.0)::INTEGER AS negative_models
      FROM d GROUP BY line_no)
SELECT v.line_no, h.text, h.target, v.positive_models, v.negative_models
FROM v LEFT JOIN holdout h USING (line_no)
WHERE v.positive_models > 0 AND v.negative_models > 0
