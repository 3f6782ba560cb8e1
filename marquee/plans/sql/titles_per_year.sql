WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT startYear, count(*) AS count FROM ct WHERE startYear IS NOT NULL GROUP BY startYear ORDER BY startYear
