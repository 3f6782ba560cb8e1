WITH cc AS (SELECT row_number() OVER () AS row_id, * FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL),
d AS (SELECT row_id, unnest(string_split(directors, ',')) AS person FROM cc),
wr AS (SELECT row_id, unnest(string_split(writers, ',')) AS person FROM cc)
SELECT d.person, count(*) AS movie_count
FROM d JOIN wr ON d.row_id = wr.row_id AND d.person = wr.person
GROUP BY d.person
ORDER BY movie_count DESC
