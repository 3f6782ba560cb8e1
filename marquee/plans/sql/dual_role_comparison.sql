WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT CASE WHEN len(list_intersect(string_split(c.directors, ','), string_split(c.writers, ','))) > 0
            THEN 'Director = Writer' ELSE 'Director ≠ Writer' END AS role_type,
       count(*) AS movie_count,
       sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avg_rating,
       avg(r.numVotes) AS avg_votes
FROM ct t JOIN crew c ON c.tconst = t.tconst JOIN ratings r ON r.tconst = t.tconst
WHERE t.titleType = 'movie' AND c.directors IS NOT NULL AND c.writers IS NOT NULL
GROUP BY 1
ORDER BY 1
