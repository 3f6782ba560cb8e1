WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM (
  SELECT t.*, r.averageRating, r.numVotes,
         CAST(row_number() OVER (PARTITION BY t.startYear ORDER BY r.averageRating DESC NULLS LAST, t.tconst) AS INTEGER) AS rank
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  WHERE t.titleType = 'movie' AND t.startYear IS NOT NULL
) WHERE rank = 1
