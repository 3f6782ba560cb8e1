WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT genres, avg(runtimeMinutes) AS avg_runtime
FROM ct WHERE runtimeMinutes IS NOT NULL GROUP BY genres ORDER BY avg_runtime DESC
