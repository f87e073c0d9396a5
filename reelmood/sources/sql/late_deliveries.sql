SELECT source, due_date, count(*) AS deliveries, count(*) FILTER (delay > 0) AS late_count,
       max(landed_at) AS last_landed_at, greatest(max(delay), 0) // 1000000 AS max_delay_seconds,
       late_count > 0 AS alert
FROM (SELECT *, epoch_us(landed_at) - epoch_us(due_date + INTERVAL 7 HOUR) AS delay FROM archives)
GROUP BY source, due_date
