WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT primaryTitle, startYear, endYear, endYear - startYear AS num_seasons FROM ct
WHERE titleType = 'tvSeries' AND endYear - startYear >= 5
ORDER BY startYear DESC
