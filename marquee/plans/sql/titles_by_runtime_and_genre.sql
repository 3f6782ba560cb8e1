WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM ct
WHERE runtimeMinutes BETWEEN 120 AND 180 AND (strpos(genres, 'Drama') > 0 OR strpos(genres, 'Thriller') > 0)
