-- Missing, repeated, null and orphan score rows per model.
WITH s AS (SELECT s.*, s.line_no IN (SELECT line_no FROM holdout) AS known FROM holdout_scores s)
SELECT model,
       count(DISTINCT line_no) FILTER (WHERE known) AS scored_lines,
       (SELECT count(*) FROM holdout) - count(DISTINCT line_no) FILTER (WHERE known) AS missing_lines,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT line_no, model, prediction, score FROM holdout_scores x
                                         WHERE x.model = s.model)) AS repeated_rows,
       count(*) FILTER (WHERE prediction IS NULL) AS null_predictions,
       count(*) FILTER (WHERE NOT known) AS orphan_rows
FROM s GROUP BY model
