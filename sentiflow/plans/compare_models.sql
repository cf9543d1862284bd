-- Confusion counts and metrics for every stored model.
WITH p AS (SELECT s.model, s.line_no, s.prediction, s.score, (CASE WHEN regexp_full_match(regexp_replace(h.target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN CASE WHEN NOT starts_with(regexp_replace(h.target, '^\s+|\s+$', '', 'g'), '-') AND regexp_matches(h.target, '[1-9]') THEN 1.0 ELSE 0.0 END END)::DOUBLE AS label FROM holdout_scores s JOIN holdout h USING (line_no)),
q AS (SELECT * FROM p WHERE prediction IS NOT NULL AND label IS NOT NULL),
c AS (SELECT model,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS n00,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS n01,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS n10,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS n11
      FROM q GROUP BY model),
r AS (SELECT model, 0.0::DOUBLE AS label, n00 AS tp, n10 AS fp, n01 AS fn, n00 + n11 AS correct, n00 + n01 + n10 + n11 AS total FROM c
      UNION ALL
      SELECT model, 1.0::DOUBLE, n11, n01, n10, n00 + n11, n00 + n01 + n10 + n11 FROM c),
m AS (SELECT model, label, tp, fp, fn,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0.0 END AS recall,
             CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE ELSE 0.0 END AS f1,
             CASE WHEN total > 0 THEN correct / total::DOUBLE ELSE 0.0 END AS accuracy
      FROM r)
SELECT model, label, tp, fp, fn, precision, recall, f1, accuracy FROM m
