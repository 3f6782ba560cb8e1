SELECT table_name, column_name, rank, value, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank
  FROM (
    SELECT 'akas' AS table_name, 'region' AS column_name, region AS value, count(*) AS count FROM akas GROUP BY region UNION ALL
    SELECT 'akas' AS table_name, 'language' AS column_name, language AS value, count(*) AS count FROM akas GROUP BY language UNION ALL
    SELECT 'principals' AS table_name, 'category' AS column_name, category AS value, count(*) AS count FROM principals GROUP BY category UNION ALL
    SELECT 'principals' AS table_name, 'job' AS column_name, job AS value, count(*) AS count FROM principals GROUP BY job UNION ALL
    SELECT 'crew' AS table_name, 'directors' AS column_name, directors AS value, count(*) AS count FROM crew GROUP BY directors UNION ALL
    SELECT 'crew' AS table_name, 'writers' AS column_name, writers AS value, count(*) AS count FROM crew GROUP BY writers UNION ALL
    SELECT 'people' AS table_name, 'birthYear' AS column_name, birthYear AS value, count(*) AS count FROM people GROUP BY birthYear UNION ALL
    SELECT 'people' AS table_name, 'primaryProfession' AS column_name, primaryProfession AS value, count(*) AS count FROM people GROUP BY primaryProfession UNION ALL
    SELECT 'episodes' AS table_name, 'tconst' AS column_name, tconst AS value, count(*) AS count FROM episodes GROUP BY tconst UNION ALL
    SELECT 'episodes' AS table_name, 'parentTconst' AS column_name, parentTconst AS value, count(*) AS count FROM episodes GROUP BY parentTconst
  )
) WHERE rank <= 10
