WITH m AS (
  SELECT t.tconst, t.primaryTitle, t.startYear, r.averageRating, r.numVotes
  FROM titles t JOIN ratings r USING (tconst)
  WHERE t.genres IS NOT NULL AND t.isAdult IN (0, 1) AND t.titleType = 'movie'
    AND r.averageRating IS NOT NULL AND r.numVotes IS NOT NULL
),
w AS (
  SELECT *, (numVotes * averageRating + 1000 * (SELECT avg(averageRating) FROM m)) / (numVotes + 1000) AS weighted_rating FROM m
)
SELECT CAST(row_number() OVER (ORDER BY weighted_rating DESC, numVotes DESC, tconst) AS INT) AS rank,
       tconst, primaryTitle, startYear, averageRating, numVotes, weighted_rating
FROM w QUALIFY rank <= 250
