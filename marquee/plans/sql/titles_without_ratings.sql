WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT tconst, titleType, primaryTitle, startYear FROM ct
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.tconst = ct.tconst)
