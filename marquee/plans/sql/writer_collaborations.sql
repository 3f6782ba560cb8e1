WITH cc AS (SELECT row_id, * FROM (SELECT row_number() OVER () AS row_id, * FROM crew)
            WHERE directors IS NOT NULL AND writers IS NOT NULL),
d AS (SELECT row_id, unnest(string_split(directors, ',')) AS director FROM cc),
wr AS (SELECT row_id, unnest(string_split(writers, ',')) AS writer FROM cc)
SELECT c.writer, n.primaryName, c.director_count
FROM (SELECT wr.writer, count(*) AS director_count FROM wr JOIN d ON wr.row_id = d.row_id GROUP BY wr.writer) c
JOIN people n ON n.nconst = c.writer
WHERE c.director_count > 1 AND n.primaryProfession IS NOT NULL
ORDER BY c.director_count DESC
