WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)),
g AS (
  SELECT DISTINCT tconst, CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade,
         unnest(string_split(genres, ',')) AS genre
  FROM ct WHERE startYear IS NOT NULL
)
SELECT g.decade, g.genre, count(*) AS titles, count(r.tconst) AS rated,
       sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avg_rating
FROM g LEFT JOIN ratings r ON r.tconst = g.tconst
GROUP BY g.decade, g.genre
