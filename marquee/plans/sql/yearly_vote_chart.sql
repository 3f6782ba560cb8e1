WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT startYear, rank, primaryTitle, numVotes, averageRating FROM (
  SELECT t.startYear, t.primaryTitle, r.averageRating, r.numVotes,
         CAST(rank() OVER (PARTITION BY t.startYear ORDER BY r.numVotes DESC NULLS LAST) AS INTEGER) AS rank
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  WHERE t.titleType = 'movie' AND t.startYear IS NOT NULL
) WHERE rank <= 3
ORDER BY startYear, rank
