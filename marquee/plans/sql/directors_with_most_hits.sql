WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT c.director, n.primaryName, c.count
FROM (
  SELECT d.director, count(*) AS count
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  JOIN (SELECT tconst, unnest(string_split(directors, ',')) AS director
        FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL) d ON d.tconst = t.tconst
  WHERE t.titleType = 'movie' AND r.averageRating > 8.0
  GROUP BY d.director
) c JOIN people n ON n.nconst = c.director
WHERE n.primaryProfession IS NOT NULL
ORDER BY c.count DESC, c.director
LIMIT 10
