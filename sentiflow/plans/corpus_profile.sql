-- One-row profile of the export's text.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(*) FILTER (WHERE length(text) = 0) AS empty_text,
       count(*) FILTER (WHERE length(text) > 0 AND regexp_full_match(text, '[\x00-\x20]+')) AS blank_text,
       count(DISTINCT text) AS distinct_texts,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM corpus)) AS distinct_rows,
       count(*) FILTER (WHERE handle IS NULL) AS null_handle,
       max(length(text))::BIGINT AS max_chars,
       avg(length(text)) AS mean_chars
FROM corpus
