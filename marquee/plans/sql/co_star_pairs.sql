WITH c AS (SELECT DISTINCT tconst, nconst FROM principals)
SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS shared_titles
FROM c a JOIN c b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY 1, 2
HAVING count(*) >= 3
