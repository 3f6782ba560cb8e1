WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.titleType,
       sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avg_rating
FROM ct t JOIN ratings r ON t.tconst = r.tconst
GROUP BY t.titleType ORDER BY avg_rating DESC NULLS LAST
