WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.primaryTitle, r.averageRating, n.primaryName
FROM ct t JOIN ratings r ON t.tconst = r.tconst
JOIN principals p ON p.tconst = t.tconst
JOIN people n ON n.nconst = p.nconst
WHERE r.averageRating >= 9.0 AND p.category = 'actor' AND n.primaryProfession IS NOT NULL
