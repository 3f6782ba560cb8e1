SELECT 'titles' AS table_name, 'tconst' AS column_name, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count, count(*) AS row_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'titleType' AS column_name, count(*) FILTER (WHERE titleType IS NULL OR titleType = '') AS missing_count, count(*) AS row_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'primaryTitle' AS column_name, count(*) FILTER (WHERE primaryTitle IS NULL OR primaryTitle = '') AS missing_count, count(*) AS row_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'originalTitle' AS column_name, count(*) FILTER (WHERE originalTitle IS NULL OR originalTitle = '') AS missing_count, count(*) AS row_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'isAdult' AS column_name, count(*) FILTER (WHERE isAdult IS NULL) AS missing_count, count(*) AS row_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'startYear' AS column_name, count(*) FILTER (WHERE startYear IS NULL) AS missing_count, count(*) AS row_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'endYear' AS column_name, count(*) FILTER (WHERE endYear IS NULL) AS missing_count, count(*) AS row_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'runtimeMinutes' AS column_name, count(*) FILTER (WHERE runtimeMinutes IS NULL) AS missing_count, count(*) AS row_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'genres' AS column_name, count(*) FILTER (WHERE genres IS NULL OR genres = '') AS missing_count, count(*) AS row_count FROM titles x
UNION ALL
SELECT 'ratings' AS table_name, 'tconst' AS column_name, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count, count(*) AS row_count FROM ratings x
UNION ALL
SELECT 'ratings' AS table_name, 'averageRating' AS column_name, count(*) FILTER (WHERE averageRating IS NULL) AS missing_count, count(*) AS row_count FROM ratings x
UNION ALL
SELECT 'ratings' AS table_name, 'numVotes' AS column_name, count(*) FILTER (WHERE numVotes IS NULL) AS missing_count, count(*) AS row_count FROM ratings x
UNION ALL
SELECT 'akas' AS table_name, 'titleId' AS column_name, count(*) FILTER (WHERE titleId IS NULL OR titleId = '') AS missing_count, count(*) AS row_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'ordering' AS column_name, count(*) FILTER (WHERE ordering IS NULL OR ordering = '') AS missing_count, count(*) AS row_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'title' AS column_name, count(*) FILTER (WHERE title IS NULL OR title = '') AS missing_count, count(*) AS row_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL OR region = '') AS missing_count, count(*) AS row_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'language' AS column_name, count(*) FILTER (WHERE language IS NULL OR language = '') AS missing_count, count(*) AS row_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'types' AS column_name, count(*) FILTER (WHERE types IS NULL OR types = '') AS missing_count, count(*) AS row_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'attributes' AS column_name, count(*) FILTER (WHERE attributes IS NULL OR attributes = '') AS missing_count, count(*) AS row_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'isOriginalTitle' AS column_name, count(*) FILTER (WHERE isOriginalTitle IS NULL OR isOriginalTitle = '') AS missing_count, count(*) AS row_count FROM akas x
UNION ALL
SELECT 'principals' AS table_name, 'tconst' AS column_name, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count, count(*) AS row_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'ordering' AS column_name, count(*) FILTER (WHERE ordering IS NULL OR ordering = '') AS missing_count, count(*) AS row_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'nconst' AS column_name, count(*) FILTER (WHERE nconst IS NULL OR nconst = '') AS missing_count, count(*) AS row_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL OR category = '') AS missing_count, count(*) AS row_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'job' AS column_name, count(*) FILTER (WHERE job IS NULL OR job = '') AS missing_count, count(*) AS row_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'characters' AS column_name, count(*) FILTER (WHERE characters IS NULL OR characters = '') AS missing_count, count(*) AS row_count FROM principals x
UNION ALL
SELECT 'crew' AS table_name, 'tconst' AS column_name, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count, count(*) AS row_count FROM crew x
UNION ALL
SELECT 'crew' AS table_name, 'directors' AS column_name, count(*) FILTER (WHERE directors IS NULL OR directors = '') AS missing_count, count(*) AS row_count FROM crew x
UNION ALL
SELECT 'crew' AS table_name, 'writers' AS column_name, count(*) FILTER (WHERE writers IS NULL OR writers = '') AS missing_count, count(*) AS row_count FROM crew x
UNION ALL
SELECT 'people' AS table_name, 'nconst' AS column_name, count(*) FILTER (WHERE nconst IS NULL OR nconst = '') AS missing_count, count(*) AS row_count FROM people x
UNION ALL
SELECT 'people' AS table_name, 'primaryName' AS column_name, count(*) FILTER (WHERE primaryName IS NULL OR primaryName = '') AS missing_count, count(*) AS row_count FROM people x
UNION ALL
SELECT 'people' AS table_name, 'birthYear' AS column_name, count(*) FILTER (WHERE birthYear IS NULL OR birthYear = '') AS missing_count, count(*) AS row_count FROM people x
UNION ALL
SELECT 'people' AS table_name, 'deathYear' AS column_name, count(*) FILTER (WHERE deathYear IS NULL OR deathYear = '') AS missing_count, count(*) AS row_count FROM people x
UNION ALL
SELECT 'people' AS table_name, 'primaryProfession' AS column_name, count(*) FILTER (WHERE primaryProfession IS NULL OR primaryProfession = '') AS missing_count, count(*) AS row_count FROM people x
UNION ALL
SELECT 'people' AS table_name, 'knownForTitles' AS column_name, count(*) FILTER (WHERE knownForTitles IS NULL OR knownForTitles = '') AS missing_count, count(*) AS row_count FROM people x
UNION ALL
SELECT 'episodes' AS table_name, 'tconst' AS column_name, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count, count(*) AS row_count FROM episodes x
UNION ALL
SELECT 'episodes' AS table_name, 'parentTconst' AS column_name, count(*) FILTER (WHERE parentTconst IS NULL OR parentTconst = '') AS missing_count, count(*) AS row_count FROM episodes x
UNION ALL
SELECT 'episodes' AS table_name, 'seasonNumber' AS column_name, count(*) FILTER (WHERE seasonNumber IS NULL OR seasonNumber = '') AS missing_count, count(*) AS row_count FROM episodes x
UNION ALL
SELECT 'episodes' AS table_name, 'episodeNumber' AS column_name, count(*) FILTER (WHERE episodeNumber IS NULL OR episodeNumber = '') AS missing_count, count(*) AS row_count FROM episodes x
