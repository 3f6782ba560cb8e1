WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT c.director, n.primaryName, c.genre, c.count
FROM (
  SELECT d.director, g.genre, count(*) AS count
  FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM ct) g
  JOIN (SELECT tconst, unnest(string_split(directors, ',')) AS director
        FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL) d ON d.tconst = g.tconst
  GROUP BY 1, 2
) c JOIN people n ON n.nconst = c.director
WHERE c.count >= 3 AND n.primaryProfession IS NOT NULL
ORDER BY c.count DESC
