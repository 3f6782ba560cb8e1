WITH d AS (
  SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
         epoch_us(arrived_at) - epoch_us(computed_at) AS delay
  FROM rating_feed
)
SELECT arrival_day, count(*) AS deliveries,
       count(*) FILTER (WHERE delay <= 60000000) AS within_minute,
       count(*) FILTER (WHERE delay <= 3600000000) AS within_hour,
       count(*) FILTER (WHERE delay <= 86400000000) AS within_day,
       count(*) FILTER (WHERE delay <= 604800000000) AS within_week,
       count(*) FILTER (WHERE delay > 604800000000) AS later,
       max(delay) / 1000000 AS max_delay_seconds
FROM d GROUP BY arrival_day
