WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT s.director, n.primaryName, s.movieCount, s.avgRating
FROM (
  SELECT d.director, count(*) AS movieCount,
         sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avgRating
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  JOIN (SELECT tconst, unnest(string_split(directors, ',')) AS director
        FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL) d ON d.tconst = t.tconst
  WHERE t.titleType = 'movie'
  GROUP BY d.director
) s JOIN people n ON n.nconst = s.director
WHERE s.movieCount >= 5 AND n.primaryProfession IS NOT NULL
ORDER BY s.avgRating DESC NULLS LAST
