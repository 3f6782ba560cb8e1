WITH c AS (SELECT DISTINCT tconst, nconst, category FROM principals WHERE category IN ('actor', 'actress')),
a AS (
  SELECT CAST(t.startYear - t.startYear % 10 AS INT) AS decade, c.category,
         t.startYear - TRY_CAST(trim(p.birthYear) AS INT) AS age
  FROM c JOIN titles t USING (tconst) JOIN people p USING (nconst)
  WHERE t.genres IS NOT NULL AND t.isAdult IN (0, 1) AND t.titleType = 'movie' AND t.startYear IS NOT NULL
    AND regexp_full_match(trim(p.birthYear), '[0-9]{4}')
)
SELECT decade, category, count(*) AS credits, avg(age) AS mean_age FROM a WHERE age BETWEEN 0 AND 120 GROUP BY 1, 2
