WITH closes AS (
    SELECT link, week_start, arg_max(cents, step) AS cents FROM timed_prices GROUP BY ALL
)
SELECT this.*, earlier.cents AS was
FROM closes this
LEFT JOIN closes earlier ON earlier.link = this.link AND earlier.week_start = this.week_start - 7
