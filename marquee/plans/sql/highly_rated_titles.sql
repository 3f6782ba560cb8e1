WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.*, r.averageRating, r.numVotes
FROM ct t JOIN ratings r ON t.tconst = r.tconst
WHERE r.averageRating > 8.0
