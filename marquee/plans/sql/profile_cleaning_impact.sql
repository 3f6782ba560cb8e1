SELECT 'titles' AS table_name, 'raw' AS stage, 'tconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'raw' AS stage, 'titleType' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE titleType IS NULL OR titleType = '') AS missing_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'raw' AS stage, 'primaryTitle' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE primaryTitle IS NULL OR primaryTitle = '') AS missing_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'raw' AS stage, 'originalTitle' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE originalTitle IS NULL OR originalTitle = '') AS missing_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'raw' AS stage, 'isAdult' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE isAdult IS NULL) AS missing_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'raw' AS stage, 'startYear' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE startYear IS NULL) AS missing_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'raw' AS stage, 'endYear' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE endYear IS NULL) AS missing_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'raw' AS stage, 'runtimeMinutes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE runtimeMinutes IS NULL) AS missing_count FROM titles x
UNION ALL
SELECT 'titles' AS table_name, 'raw' AS stage, 'genres' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE genres IS NULL OR genres = '') AS missing_count FROM titles x
UNION ALL
SELECT 'ratings' AS table_name, 'raw' AS stage, 'tconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count FROM ratings x
UNION ALL
SELECT 'ratings' AS table_name, 'raw' AS stage, 'averageRating' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE averageRating IS NULL) AS missing_count FROM ratings x
UNION ALL
SELECT 'ratings' AS table_name, 'raw' AS stage, 'numVotes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE numVotes IS NULL) AS missing_count FROM ratings x
UNION ALL
SELECT 'akas' AS table_name, 'raw' AS stage, 'titleId' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE titleId IS NULL OR titleId = '') AS missing_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'raw' AS stage, 'ordering' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ordering IS NULL OR ordering = '') AS missing_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'raw' AS stage, 'title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE title IS NULL OR title = '') AS missing_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'raw' AS stage, 'region' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE region IS NULL OR region = '') AS missing_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'raw' AS stage, 'language' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE language IS NULL OR language = '') AS missing_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'raw' AS stage, 'types' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE types IS NULL OR types = '') AS missing_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'raw' AS stage, 'attributes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE attributes IS NULL OR attributes = '') AS missing_count FROM akas x
UNION ALL
SELECT 'akas' AS table_name, 'raw' AS stage, 'isOriginalTitle' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE isOriginalTitle IS NULL OR isOriginalTitle = '') AS missing_count FROM akas x
UNION ALL
SELECT 'principals' AS table_name, 'raw' AS stage, 'tconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'raw' AS stage, 'ordering' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ordering IS NULL OR ordering = '') AS missing_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'raw' AS stage, 'nconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE nconst IS NULL OR nconst = '') AS missing_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'raw' AS stage, 'category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE category IS NULL OR category = '') AS missing_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'raw' AS stage, 'job' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE job IS NULL OR job = '') AS missing_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'raw' AS stage, 'characters' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE characters IS NULL OR characters = '') AS missing_count FROM principals x
UNION ALL
SELECT 'crew' AS table_name, 'raw' AS stage, 'tconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count FROM crew x
UNION ALL
SELECT 'crew' AS table_name, 'raw' AS stage, 'directors' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE directors IS NULL OR directors = '') AS missing_count FROM crew x
UNION ALL
SELECT 'crew' AS table_name, 'raw' AS stage, 'writers' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE writers IS NULL OR writers = '') AS missing_count FROM crew x
UNION ALL
SELECT 'people' AS table_name, 'raw' AS stage, 'nconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE nconst IS NULL OR nconst = '') AS missing_count FROM people x
UNION ALL
SELECT 'people' AS table_name, 'raw' AS stage, 'primaryName' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE primaryName IS NULL OR primaryName = '') AS missing_count FROM people x
UNION ALL
SELECT 'people' AS table_name, 'raw' AS stage, 'birthYear' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE birthYear IS NULL OR birthYear = '') AS missing_count FROM people x
UNION ALL
SELECT 'people' AS table_name, 'raw' AS stage, 'deathYear' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE deathYear IS NULL OR deathYear = '') AS missing_count FROM people x
UNION ALL
SELECT 'people' AS table_name, 'raw' AS stage, 'primaryProfession' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE primaryProfession IS NULL OR primaryProfession = '') AS missing_count FROM people x
UNION ALL
SELECT 'people' AS table_name, 'raw' AS stage, 'knownForTitles' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE knownForTitles IS NULL OR knownForTitles = '') AS missing_count FROM people x
UNION ALL
SELECT 'episodes' AS table_name, 'raw' AS stage, 'tconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count FROM episodes x
UNION ALL
SELECT 'episodes' AS table_name, 'raw' AS stage, 'parentTconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE parentTconst IS NULL OR parentTconst = '') AS missing_count FROM episodes x
UNION ALL
SELECT 'episodes' AS table_name, 'raw' AS stage, 'seasonNumber' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE seasonNumber IS NULL OR seasonNumber = '') AS missing_count FROM episodes x
UNION ALL
SELECT 'episodes' AS table_name, 'raw' AS stage, 'episodeNumber' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE episodeNumber IS NULL OR episodeNumber = '') AS missing_count FROM episodes x
UNION ALL
SELECT 'titles' AS table_name, 'cleaned' AS stage, 'tconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count FROM (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)) x
UNION ALL
SELECT 'titles' AS table_name, 'cleaned' AS stage, 'titleType' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE titleType IS NULL OR titleType = '') AS missing_count FROM (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)) x
UNION ALL
SELECT 'titles' AS table_name, 'cleaned' AS stage, 'primaryTitle' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE primaryTitle IS NULL OR primaryTitle = '') AS missing_count FROM (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)) x
UNION ALL
SELECT 'titles' AS table_name, 'cleaned' AS stage, 'originalTitle' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE originalTitle IS NULL OR originalTitle = '') AS missing_count FROM (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)) x
UNION ALL
SELECT 'titles' AS table_name, 'cleaned' AS stage, 'isAdult' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE isAdult IS NULL) AS missing_count FROM (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)) x
UNION ALL
SELECT 'titles' AS table_name, 'cleaned' AS stage, 'startYear' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE startYear IS NULL) AS missing_count FROM (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)) x
UNION ALL
SELECT 'titles' AS table_name, 'cleaned' AS stage, 'endYear' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE endYear IS NULL) AS missing_count FROM (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)) x
UNION ALL
SELECT 'titles' AS table_name, 'cleaned' AS stage, 'runtimeMinutes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE runtimeMinutes IS NULL) AS missing_count FROM (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)) x
UNION ALL
SELECT 'titles' AS table_name, 'cleaned' AS stage, 'genres' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE genres IS NULL OR genres = '') AS missing_count FROM (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)) x
UNION ALL
SELECT 'ratings' AS table_name, 'cleaned' AS stage, 'tconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count FROM ratings x
UNION ALL
SELECT 'ratings' AS table_name, 'cleaned' AS stage, 'averageRating' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE averageRating IS NULL) AS missing_count FROM ratings x
UNION ALL
SELECT 'ratings' AS table_name, 'cleaned' AS stage, 'numVotes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE numVotes IS NULL) AS missing_count FROM ratings x
UNION ALL
SELECT 'akas' AS table_name, 'cleaned' AS stage, 'titleId' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE titleId IS NULL OR titleId = '') AS missing_count FROM (SELECT * FROM akas WHERE region IS NOT NULL) x
UNION ALL
SELECT 'akas' AS table_name, 'cleaned' AS stage, 'ordering' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ordering IS NULL OR ordering = '') AS missing_count FROM (SELECT * FROM akas WHERE region IS NOT NULL) x
UNION ALL
SELECT 'akas' AS table_name, 'cleaned' AS stage, 'title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE title IS NULL OR title = '') AS missing_count FROM (SELECT * FROM akas WHERE region IS NOT NULL) x
UNION ALL
SELECT 'akas' AS table_name, 'cleaned' AS stage, 'region' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE region IS NULL OR region = '') AS missing_count FROM (SELECT * FROM akas WHERE region IS NOT NULL) x
UNION ALL
SELECT 'akas' AS table_name, 'cleaned' AS stage, 'language' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE language IS NULL OR language = '') AS missing_count FROM (SELECT * FROM akas WHERE region IS NOT NULL) x
UNION ALL
SELECT 'akas' AS table_name, 'cleaned' AS stage, 'types' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE types IS NULL OR types = '') AS missing_count FROM (SELECT * FROM akas WHERE region IS NOT NULL) x
UNION ALL
SELECT 'akas' AS table_name, 'cleaned' AS stage, 'attributes' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE attributes IS NULL OR attributes = '') AS missing_count FROM (SELECT * FROM akas WHERE region IS NOT NULL) x
UNION ALL
SELECT 'akas' AS table_name, 'cleaned' AS stage, 'isOriginalTitle' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE isOriginalTitle IS NULL OR isOriginalTitle = '') AS missing_count FROM (SELECT * FROM akas WHERE region IS NOT NULL) x
UNION ALL
SELECT 'principals' AS table_name, 'cleaned' AS stage, 'tconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'cleaned' AS stage, 'ordering' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ordering IS NULL OR ordering = '') AS missing_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'cleaned' AS stage, 'nconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE nconst IS NULL OR nconst = '') AS missing_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'cleaned' AS stage, 'category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE category IS NULL OR category = '') AS missing_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'cleaned' AS stage, 'job' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE job IS NULL OR job = '') AS missing_count FROM principals x
UNION ALL
SELECT 'principals' AS table_name, 'cleaned' AS stage, 'characters' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE characters IS NULL OR characters = '') AS missing_count FROM principals x
UNION ALL
SELECT 'crew' AS table_name, 'cleaned' AS stage, 'tconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count FROM (SELECT * FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL) x
UNION ALL
SELECT 'crew' AS table_name, 'cleaned' AS stage, 'directors' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE directors IS NULL OR directors = '') AS missing_count FROM (SELECT * FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL) x
UNION ALL
SELECT 'crew' AS table_name, 'cleaned' AS stage, 'writers' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE writers IS NULL OR writers = '') AS missing_count FROM (SELECT * FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL) x
UNION ALL
SELECT 'people' AS table_name, 'cleaned' AS stage, 'nconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE nconst IS NULL OR nconst = '') AS missing_count FROM (SELECT * FROM people WHERE primaryProfession IS NOT NULL) x
UNION ALL
SELECT 'people' AS table_name, 'cleaned' AS stage, 'primaryName' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE primaryName IS NULL OR primaryName = '') AS missing_count FROM (SELECT * FROM people WHERE primaryProfession IS NOT NULL) x
UNION ALL
SELECT 'people' AS table_name, 'cleaned' AS stage, 'birthYear' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE birthYear IS NULL OR birthYear = '') AS missing_count FROM (SELECT * FROM people WHERE primaryProfession IS NOT NULL) x
UNION ALL
SELECT 'people' AS table_name, 'cleaned' AS stage, 'deathYear' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE deathYear IS NULL OR deathYear = '') AS missing_count FROM (SELECT * FROM people WHERE primaryProfession IS NOT NULL) x
UNION ALL
SELECT 'people' AS table_name, 'cleaned' AS stage, 'primaryProfession' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE primaryProfession IS NULL OR primaryProfession = '') AS missing_count FROM (SELECT * FROM people WHERE primaryProfession IS NOT NULL) x
UNION ALL
SELECT 'people' AS table_name, 'cleaned' AS stage, 'knownForTitles' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE knownForTitles IS NULL OR knownForTitles = '') AS missing_count FROM (SELECT * FROM people WHERE primaryProfession IS NOT NULL) x
UNION ALL
SELECT 'episodes' AS table_name, 'cleaned' AS stage, 'tconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tconst IS NULL OR tconst = '') AS missing_count FROM (SELECT * FROM episodes WHERE tconst IS NOT NULL AND parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL) x
UNION ALL
SELECT 'episodes' AS table_name, 'cleaned' AS stage, 'parentTconst' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE parentTconst IS NULL OR parentTconst = '') AS missing_count FROM (SELECT * FROM episodes WHERE tconst IS NOT NULL AND parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL) x
UNION ALL
SELECT 'episodes' AS table_name, 'cleaned' AS stage, 'seasonNumber' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE seasonNumber IS NULL OR seasonNumber = '') AS missing_count FROM (SELECT * FROM episodes WHERE tconst IS NOT NULL AND parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL) x
UNION ALL
SELECT 'episodes' AS table_name, 'cleaned' AS stage, 'episodeNumber' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE episodeNumber IS NULL OR episodeNumber = '') AS missing_count FROM (SELECT * FROM episodes WHERE tconst IS NOT NULL AND parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL) x
