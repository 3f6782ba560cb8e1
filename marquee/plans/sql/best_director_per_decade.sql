WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT decade, director, primaryName, avgRating, rank FROM (
  SELECT s.decade, s.director, n.primaryName, s.avgRating,
         CAST(rank() OVER (PARTITION BY s.decade ORDER BY s.avgRating DESC NULLS LAST) AS INTEGER) AS rank
  FROM (
    SELECT CAST(floor(t.startYear / 10) * 10 AS INTEGER) AS decade, d.director, count(*) AS n,
           sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avgRating
    FROM ct t JOIN ratings r ON t.tconst = r.tconst
    JOIN (SELECT tconst, unnest(string_split(directors, ',')) AS director
          FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL) d ON d.tconst = t.tconst
    WHERE t.titleType = 'movie' AND t.startYear IS NOT NULL
    GROUP BY 1, 2
  ) s JOIN people n ON n.nconst = s.director
  WHERE s.n >= 3 AND n.primaryProfession IS NOT NULL
) WHERE rank = 1
ORDER BY decade
