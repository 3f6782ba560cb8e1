WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT decade, movie_count,
       floor((20 * s + n) / (2 * n)) / 100 AS avg_rating
FROM (
  SELECT CAST(floor(t.startYear / 10) * 10 AS INTEGER) AS decade, count(*) AS movie_count,
         sum(CAST(round(r.averageRating * 10) AS BIGINT)) AS s, count(r.averageRating) AS n
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  WHERE t.titleType = 'movie' AND t.startYear IS NOT NULL
  GROUP BY 1
) WHERE movie_count >= 50
ORDER BY decade
