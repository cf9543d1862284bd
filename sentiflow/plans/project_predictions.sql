-- Raw hold-out text with the linear SVM's stored prediction.
SELECT s.line_no, h.text, s.prediction
FROM holdout_scores s JOIN holdout h USING (line_no)
WHERE s.model = 'linear_svc'
