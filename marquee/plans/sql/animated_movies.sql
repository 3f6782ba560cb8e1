WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT primaryTitle, startYear, genres, runtimeMinutes FROM ct
WHERE titleType = 'movie' AND strpos(genres, 'Animation') > 0
ORDER BY startYear DESC NULLS LAST
