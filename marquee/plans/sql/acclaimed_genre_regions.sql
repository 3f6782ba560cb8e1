WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.primaryTitle, r.averageRating, a.region
FROM ct t JOIN ratings r ON t.tconst = r.tconst JOIN akas a ON a.titleId = t.tconst
WHERE t.titleType = 'movie' AND t.genres LIKE '%Drama%' AND t.startYear > 2010
  AND r.averageRating > 8.5 AND a.region IS NOT NULL
