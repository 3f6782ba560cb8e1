SELECT CAST(row_number() OVER (ORDER BY c.movie_count DESC, c.nconst) AS INTEGER) AS rank,
       n.primaryName, c.movie_count
FROM (SELECT nconst, count(*) AS movie_count FROM principals WHERE category = 'actor' GROUP BY nconst) c
JOIN people n ON n.nconst = c.nconst
WHERE n.primaryProfession IS NOT NULL
