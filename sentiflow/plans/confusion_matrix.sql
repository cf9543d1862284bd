-- Actual against predicted class for the linear SVM, zero-filled.
WITH p AS (SELECT s.model, s.line_no, s.prediction, s.score, (CASE WHEN regexp_full_match(regexp_replace(h.target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN CASE WHEN NOT starts_with(regexp_replace(h.target, '^\s+|\s+$', '', 'g'), '-') AND regexp_matches(h.target, '[1-9]') THEN 1.0 ELSE 0.0 END END)::DOUBLE AS label FROM holdout_scores s JOIN holdout h USING (line_no)),
q AS (SELECT * FROM p WHERE model = 'linear_svc' AND prediction IS NOT NULL AND label IS NOT NULL),
g AS (SELECT * FROM (VALUES (0.0::DOUBLE, 0.0::DOUBLE), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) t(label, prediction))
SELECT g.label, g.prediction,
       (SELECT count(*) FROM q WHERE q.label = g.label AND q.prediction = g.prediction) AS n
FROM g
