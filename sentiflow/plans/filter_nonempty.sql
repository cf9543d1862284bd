-- Feed lines with at least one character.
SELECT line_id, line FROM feed WHERE length(line) > 0
