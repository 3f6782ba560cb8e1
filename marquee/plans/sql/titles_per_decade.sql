WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, count(*) AS count
FROM ct WHERE startYear IS NOT NULL GROUP BY 1 ORDER BY 1
