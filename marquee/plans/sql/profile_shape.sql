SELECT 'titles' AS table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       true AS nullable,
       (SELECT count(*) FROM titles) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'titles') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'titles'
UNION ALL
SELECT 'ratings' AS table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       true AS nullable,
       (SELECT count(*) FROM ratings) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'ratings') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'ratings'
UNION ALL
SELECT 'akas' AS table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       true AS nullable,
       (SELECT count(*) FROM akas) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'akas') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'akas'
UNION ALL
SELECT 'principals' AS table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       true AS nullable,
       (SELECT count(*) FROM principals) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'principals') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'principals'
UNION ALL
SELECT 'crew' AS table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       true AS nullable,
       (SELECT count(*) FROM crew) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'crew') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'crew'
UNION ALL
SELECT 'people' AS table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       true AS nullable,
       (SELECT count(*) FROM people) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'people') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'people'
UNION ALL
SELECT 'episodes' AS table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       true AS nullable,
       (SELECT count(*) FROM episodes) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'episodes') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'episodes'
