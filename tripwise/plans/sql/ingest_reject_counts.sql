WITH /*common*/,
outcomes(outcome) AS (VALUES ('valid'), ('blank'), ('non_numeric'), ('bad_time'), ('missing_station'))
SELECT o.outcome, count(c.line_no) AS lines
FROM outcomes o LEFT JOIN checked c ON coalesce(c.reject_reason, 'valid') = o.outcome
GROUP BY o.outcome
