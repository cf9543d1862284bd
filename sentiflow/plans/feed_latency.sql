-- Per micro-batch: lines, dated, late (over 600 s), future-dated, largest delay.
SELECT batch_no, count(*) AS lines, count(sent_at) AS dated_lines,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 600000000) AS late_lines,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) < 0) AS future_lines,
       max(epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0 AS max_delay_seconds
FROM feed GROUP BY batch_no
