WITH g AS (
  SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre
  FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM g a JOIN g b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY 1, 2
