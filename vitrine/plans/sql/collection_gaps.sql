SELECT
    link,
    observed_at AS gap_from,
    lead(observed_at) OVER (PARTITION BY link ORDER BY observed_at) AS gap_to,
    date_diff('second', observed_at, coalesce(gap_to, max(observed_at) OVER ())) AS gap_seconds
FROM (SELECT DISTINCT link, observed_at FROM timed)
QUALIFY gap_seconds > 259200
