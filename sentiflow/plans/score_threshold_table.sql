-- Predicted positives and hits per model at fixed score cuts.
WITH p AS (SELECT s.model, s.line_no, s.prediction, s.score, (CASE WHEN regexp_full_match(regexp_replace(h.target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN CASE WHEN NOT starts_with(regexp_replace(h.target, '^\s+|\s+$', '', 'g'), '-') AND regexp_matches(h.target, '[1-9]') THEN 1.0 ELSE 0.0 END END)::DOUBLE AS label FROM holdout_scores s JOIN holdout h USING (line_no)),
q AS (SELECT * FROM p WHERE score IS NOT NULL AND label IS NOT NULL),
t AS (SELECT * FROM (VALUES (0, -1.0, 0.1), (1, -0.5, 0.3), (2, 0.0, 0.5), (3, 0.5, 0.7), (4, 1.0, 0.9)) v(i, margin_cut, prob_cut)),
mt AS (SELECT DISTINCT q.model, CASE WHEN q.model = 'linear_svc' THEN t.margin_cut ELSE t.prob_cut END::DOUBLE AS threshold
       FROM q CROSS JOIN t)
SELECT mt.model, mt.threshold,
       (SELECT count(*) FROM q WHERE q.model = mt.model AND q.score > mt.threshold) AS predicted_positive,
       (SELECT count(*) FROM q WHERE q.model = mt.model AND q.score > mt.threshold AND q.label = 1.0) AS true_positive,
       (SELECT count(*) FROM q WHERE q.model = mt.model AND q.label = 1.0) AS actual_positive
FROM mt
