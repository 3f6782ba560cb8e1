WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT primaryTitle, startYear, runtimeMinutes, genres FROM ct WHERE titleType = 'movie' AND startYear = 2020
