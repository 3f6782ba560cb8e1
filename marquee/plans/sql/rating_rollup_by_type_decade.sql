WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)),
j AS (
  SELECT t.titleType, CAST(floor(t.startYear / 10) * 10 AS INTEGER) AS decade, r.averageRating
  FROM ct t JOIN ratings r ON r.tconst = t.tconst
)
SELECT titleType, decade, 0 AS level, count(*) AS titles,
       sum(round(averageRating * 10))::DOUBLE / (10 * count(averageRating)) AS avg_rating
FROM j GROUP BY titleType, decade
UNION ALL
SELECT titleType, NULL, 1, count(*), sum(round(averageRating * 10))::DOUBLE / (10 * count(averageRating))
FROM j GROUP BY titleType
UNION ALL
SELECT NULL, NULL, 2, count(*), sum(round(averageRating * 10))::DOUBLE / (10 * count(averageRating))
FROM j
