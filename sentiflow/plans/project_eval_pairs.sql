-- (prediction, label) pairs of the linear SVM.
SELECT line_no, prediction, label FROM (
  SELECT s.line_no, s.prediction, (CASE WHEN regexp_full_match(regexp_replace(h.target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN CASE WHEN NOT starts_with(regexp_replace(h.target, '^\s+|\s+$', '', 'g'), '-') AND regexp_matches(h.target, '[1-9]') THEN 1.0 ELSE 0.0 END END)::DOUBLE AS label
  FROM holdout_scores s JOIN holdout h USING (line_no)
  WHERE s.model = 'linear_svc')
WHERE prediction IS NOT NULL AND label IS NOT NULL
