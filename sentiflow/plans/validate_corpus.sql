-- Quarantined rows: unparseable label first, then null text.
WITH l AS (
  SELECT msg_id, target, text,
         regexp_full_match(regexp_replace(target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AS ok_label
  FROM corpus)
SELECT msg_id, target, text,
       CASE WHEN ok_label IS NOT TRUE THEN 'bad_label' ELSE 'no_text' END AS reason
FROM l WHERE ok_label IS NOT TRUE OR text IS NULL
