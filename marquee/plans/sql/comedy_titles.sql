WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM ct WHERE strpos(genres, 'Comedy') > 0
