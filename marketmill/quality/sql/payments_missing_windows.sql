SELECT account_number,
       max(window_end) OVER (PARTITION BY account_number ORDER BY window_start
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
       window_start AS gap_end, date_diff('second', gap_start, gap_end) AS missing_seconds
FROM report_pages WHERE account_number IS NOT NULL AND window_start < window_end
QUALIFY gap_start < gap_end
