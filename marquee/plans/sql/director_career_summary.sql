WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)),
d AS (
  SELECT DISTINCT tconst, unnest(string_split(directors, ',')) AS director
  FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL
)
SELECT d.director, p.primaryName, count(*) AS titles, min(t.startYear) AS first_year, max(t.startYear) AS last_year,
       count(r.tconst) AS rated_titles,
       sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avg_rating
FROM d JOIN ct t ON t.tconst = d.tconst
LEFT JOIN ratings r ON r.tconst = d.tconst
LEFT JOIN people p ON p.nconst = d.director
GROUP BY d.director, p.primaryName
