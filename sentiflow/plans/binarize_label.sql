-- Parsed 0/1 class of each exported label; null when not an integer.
SELECT msg_id, target,
       CASE WHEN regexp_full_match(regexp_replace(target, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN CASE WHEN NOT starts_with(regexp_replace(target, '^\s+|\s+$', '', 'g'), '-')
                           AND regexp_matches(target, '[1-9]') THEN 1 ELSE 0 END
       END::INTEGER AS label
FROM corpus
