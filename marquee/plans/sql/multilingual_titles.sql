WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.tconst, t.primaryTitle, t.titleType, l.langs
FROM (SELECT titleId, count(DISTINCT language) AS langs FROM akas WHERE region IS NOT NULL GROUP BY titleId) l
JOIN ct t ON t.tconst = l.titleId
WHERE l.langs >= 3
ORDER BY l.langs DESC, t.primaryTitle
