SELECT 'titles' AS table_name, 'startYear' AS column_name, count(startYear) AS non_null, avg(CAST(startYear AS DOUBLE)) AS mean, stddev_samp(CAST(startYear AS DOUBLE)) AS stddev, CAST(min(startYear) AS VARCHAR) AS min, CAST(max(startYear) AS VARCHAR) AS max FROM titles
UNION ALL
SELECT 'titles' AS table_name, 'endYear' AS column_name, count(endYear) AS non_null, avg(CAST(endYear AS DOUBLE)) AS mean, stddev_samp(CAST(endYear AS DOUBLE)) AS stddev, CAST(min(endYear) AS VARCHAR) AS min, CAST(max(endYear) AS VARCHAR) AS max FROM titles
UNION ALL
SELECT 'titles' AS table_name, 'runtimeMinutes' AS column_name, count(runtimeMinutes) AS non_null, avg(CAST(runtimeMinutes AS DOUBLE)) AS mean, stddev_samp(CAST(runtimeMinutes AS DOUBLE)) AS stddev, CAST(min(runtimeMinutes) AS VARCHAR) AS min, CAST(max(runtimeMinutes) AS VARCHAR) AS max FROM titles
UNION ALL
SELECT 'ratings' AS table_name, 'averageRating' AS column_name, count(averageRating) AS non_null, avg(CAST(averageRating AS DOUBLE)) AS mean, stddev_samp(CAST(averageRating AS DOUBLE)) AS stddev, CAST(min(averageRating) AS VARCHAR) AS min, CAST(max(averageRating) AS VARCHAR) AS max FROM ratings
UNION ALL
SELECT 'ratings' AS table_name, 'numVotes' AS column_name, count(numVotes) AS non_null, avg(CAST(numVotes AS DOUBLE)) AS mean, stddev_samp(CAST(numVotes AS DOUBLE)) AS stddev, CAST(min(numVotes) AS VARCHAR) AS min, CAST(max(numVotes) AS VARCHAR) AS max FROM ratings
UNION ALL
SELECT 'akas' AS table_name, 'region' AS column_name, count(region) AS non_null, avg(TRY_CAST(trim(region) AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(trim(region) AS DOUBLE)) AS stddev, min(region) AS min, max(region) AS max FROM akas
UNION ALL
SELECT 'akas' AS table_name, 'language' AS column_name, count(language) AS non_null, avg(TRY_CAST(trim(language) AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(trim(language) AS DOUBLE)) AS stddev, min(language) AS min, max(language) AS max FROM akas
UNION ALL
SELECT 'principals' AS table_name, 'category' AS column_name, count(category) AS non_null, avg(TRY_CAST(trim(category) AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(trim(category) AS DOUBLE)) AS stddev, min(category) AS min, max(category) AS max FROM principals
UNION ALL
SELECT 'principals' AS table_name, 'job' AS column_name, count(job) AS non_null, avg(TRY_CAST(trim(job) AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(trim(job) AS DOUBLE)) AS stddev, min(job) AS min, max(job) AS max FROM principals
UNION ALL
SELECT 'crew' AS table_name, 'directors' AS column_name, count(directors) AS non_null, avg(TRY_CAST(trim(directors) AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(trim(directors) AS DOUBLE)) AS stddev, min(directors) AS min, max(directors) AS max FROM crew
UNION ALL
SELECT 'crew' AS table_name, 'writers' AS column_name, count(writers) AS non_null, avg(TRY_CAST(trim(writers) AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(trim(writers) AS DOUBLE)) AS stddev, min(writers) AS min, max(writers) AS max FROM crew
UNION ALL
SELECT 'people' AS table_name, 'birthYear' AS column_name, count(birthYear) AS non_null, avg(TRY_CAST(trim(birthYear) AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(trim(birthYear) AS DOUBLE)) AS stddev, min(birthYear) AS min, max(birthYear) AS max FROM people
UNION ALL
SELECT 'people' AS table_name, 'primaryProfession' AS column_name, count(primaryProfession) AS non_null, avg(TRY_CAST(trim(primaryProfession) AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(trim(primaryProfession) AS DOUBLE)) AS stddev, min(primaryProfession) AS min, max(primaryProfession) AS max FROM people
UNION ALL
SELECT 'episodes' AS table_name, 'tconst' AS column_name, count(tconst) AS non_null, avg(TRY_CAST(trim(tconst) AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(trim(tconst) AS DOUBLE)) AS stddev, min(tconst) AS min, max(tconst) AS max FROM episodes
UNION ALL
SELECT 'episodes' AS table_name, 'parentTconst' AS column_name, count(parentTconst) AS non_null, avg(TRY_CAST(trim(parentTconst) AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(trim(parentTconst) AS DOUBLE)) AS stddev, min(parentTconst) AS min, max(parentTconst) AS max FROM episodes
