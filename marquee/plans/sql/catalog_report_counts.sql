SELECT question, row_count FROM (
SELECT 'acclaimed_genre_regions' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.primaryTitle, r.averageRating, a.region
FROM ct t JOIN ratings r ON t.tconst = r.tconst JOIN akas a ON a.titleId = t.tconst
WHERE t.titleType = 'movie' AND t.genres LIKE '%Drama%' AND t.startYear > 2010
  AND r.averageRating > 8.5 AND a.region IS NOT NULL
)) AS row_count
UNION ALL
SELECT 'long_movies' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM ct WHERE titleType = 'movie' AND runtimeMinutes > 120
)) AS row_count
UNION ALL
SELECT 'early_non_adult_titles' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM ct WHERE isAdult = 0 AND startYear < 1950
)) AS row_count
UNION ALL
SELECT 'comedy_titles' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM ct WHERE strpos(genres, 'Comedy') > 0
)) AS row_count
UNION ALL
SELECT 'highly_rated_titles' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.*, r.averageRating, r.numVotes
FROM ct t JOIN ratings r ON t.tconst = r.tconst
WHERE r.averageRating > 8.0
)) AS row_count
UNION ALL
SELECT 'titles_over_100k_votes' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.*, r.averageRating, r.numVotes
FROM ct t JOIN ratings r ON t.tconst = r.tconst
WHERE r.numVotes > 100000
)) AS row_count
UNION ALL
SELECT 'titles_per_year' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT startYear, count(*) AS count FROM ct WHERE startYear IS NOT NULL GROUP BY startYear ORDER BY startYear
)) AS row_count
UNION ALL
SELECT 'runtime_by_genre_set' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT genres, avg(runtimeMinutes) AS avg_runtime
FROM ct WHERE runtimeMinutes IS NOT NULL GROUP BY genres ORDER BY avg_runtime DESC
)) AS row_count
UNION ALL
SELECT 'best_movie_per_year' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM (
  SELECT t.*, r.averageRating, r.numVotes,
         CAST(row_number() OVER (PARTITION BY t.startYear ORDER BY r.averageRating DESC NULLS LAST, t.tconst) AS INTEGER) AS rank
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  WHERE t.titleType = 'movie' AND t.startYear IS NOT NULL
) WHERE rank = 1
)) AS row_count
UNION ALL
SELECT 'most_voted_movies_per_year' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM (
  SELECT t.*, r.averageRating, r.numVotes,
         CAST(rank() OVER (PARTITION BY t.startYear ORDER BY r.numVotes DESC NULLS LAST) AS INTEGER) AS rank
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  WHERE t.titleType = 'movie' AND t.startYear IS NOT NULL
) WHERE rank <= 3
)) AS row_count
UNION ALL
SELECT 'ukrainian_akas' AS question, (SELECT count(*) FROM (
SELECT * FROM akas WHERE region IS NOT NULL AND language = 'uk'
)) AS row_count
UNION ALL
SELECT 'recent_shorts' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM ct WHERE titleType = 'short' AND startYear >= 2015 AND runtimeMinutes < 40
)) AS row_count
UNION ALL
SELECT 'documentary_titles' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM ct WHERE strpos(genres, 'Documentary') > 0
)) AS row_count
UNION ALL
SELECT 'titles_over_50k_votes' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.*, r.averageRating, r.numVotes
FROM ct t JOIN ratings r ON t.tconst = r.tconst
WHERE r.numVotes > 50000
)) AS row_count
UNION ALL
SELECT 'top_rated_series' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.*, r.averageRating, r.numVotes
FROM ct t JOIN ratings r ON t.tconst = r.tconst
WHERE t.titleType = 'tvSeries' AND r.averageRating >= 8.5
)) AS row_count
UNION ALL
SELECT 'rating_by_title_type' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.titleType,
       sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avg_rating
FROM ct t JOIN ratings r ON t.tconst = r.tconst
GROUP BY t.titleType ORDER BY avg_rating DESC NULLS LAST
)) AS row_count
UNION ALL
SELECT 'titles_per_decade' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, count(*) AS count
FROM ct WHERE startYear IS NOT NULL GROUP BY 1 ORDER BY 1
)) AS row_count
UNION ALL
SELECT 'best_movies_per_genre_set' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM (
  SELECT t.*, r.averageRating, r.numVotes,
         CAST(row_number() OVER (PARTITION BY t.genres ORDER BY r.averageRating DESC NULLS LAST, t.tconst) AS INTEGER) AS rank
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  WHERE t.titleType = 'movie'
) WHERE rank <= 5
)) AS row_count
UNION ALL
SELECT 'most_voted_per_genre_set' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM (
  SELECT t.*, r.averageRating, r.numVotes,
         CAST(row_number() OVER (PARTITION BY t.genres ORDER BY r.numVotes DESC NULLS LAST, t.tconst) AS INTEGER) AS rank
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  WHERE t.titleType = 'movie'
) WHERE rank = 1
)) AS row_count
UNION ALL
SELECT 'movies_of_year' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT primaryTitle, startYear, runtimeMinutes, genres FROM ct WHERE titleType = 'movie' AND startYear = 2020
)) AS row_count
UNION ALL
SELECT 'animated_movies' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT primaryTitle, startYear, genres, runtimeMinutes FROM ct
WHERE titleType = 'movie' AND strpos(genres, 'Animation') > 0
ORDER BY startYear DESC NULLS LAST
)) AS row_count
UNION ALL
SELECT 'french_akas' AS question, (SELECT count(*) FROM (
SELECT title, region, language, types FROM akas
WHERE region IS NOT NULL AND language = 'fr' AND title IS NOT NULL
)) AS row_count
UNION ALL
SELECT 'long_running_series' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT primaryTitle, startYear, endYear, endYear - startYear AS num_seasons FROM ct
WHERE titleType = 'tvSeries' AND endYear - startYear >= 5
ORDER BY startYear DESC
)) AS row_count
UNION ALL
SELECT 'multilingual_titles' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.tconst, t.primaryTitle, t.titleType, l.langs
FROM (SELECT titleId, count(DISTINCT language) AS langs FROM akas WHERE region IS NOT NULL GROUP BY titleId) l
JOIN ct t ON t.tconst = l.titleId
WHERE l.langs >= 3
ORDER BY l.langs DESC, t.primaryTitle
)) AS row_count
UNION ALL
SELECT 'actors_in_top_titles' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT t.primaryTitle, r.averageRating, n.primaryName
FROM ct t JOIN ratings r ON t.tconst = r.tconst
JOIN principals p ON p.tconst = t.tconst
JOIN people n ON n.nconst = p.nconst
WHERE r.averageRating >= 9.0 AND p.category = 'actor' AND n.primaryProfession IS NOT NULL
)) AS row_count
UNION ALL
SELECT 'titles_by_genre_and_type' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT genre, titleType, count(*) AS count
FROM (SELECT unnest(string_split(genres, ',')) AS genre, titleType FROM ct WHERE titleType IS NOT NULL)
GROUP BY genre, titleType ORDER BY genre, count DESC
)) AS row_count
UNION ALL
SELECT 'movie_rating_by_decade' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT decade, movie_count,
       floor((20 * s + n) / (2 * n)) / 100 AS avg_rating
FROM (
  SELECT CAST(floor(t.startYear / 10) * 10 AS INTEGER) AS decade, count(*) AS movie_count,
         sum(CAST(round(r.averageRating * 10) AS BIGINT)) AS s, count(r.averageRating) AS n
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  WHERE t.titleType = 'movie' AND t.startYear IS NOT NULL
  GROUP BY 1
) WHERE movie_count >= 50
ORDER BY decade
)) AS row_count
UNION ALL
SELECT 'actor_credit_ranking' AS question, (SELECT count(*) FROM (
SELECT CAST(row_number() OVER (ORDER BY c.movie_count DESC, c.nconst) AS INTEGER) AS rank,
       n.primaryName, c.movie_count
FROM (SELECT nconst, count(*) AS movie_count FROM principals WHERE category = 'actor' GROUP BY nconst) c
JOIN people n ON n.nconst = c.nconst
WHERE n.primaryProfession IS NOT NULL
)) AS row_count
UNION ALL
SELECT 'yearly_vote_chart' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT startYear, rank, primaryTitle, numVotes, averageRating FROM (
  SELECT t.startYear, t.primaryTitle, r.averageRating, r.numVotes,
         CAST(rank() OVER (PARTITION BY t.startYear ORDER BY r.numVotes DESC NULLS LAST) AS INTEGER) AS rank
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  WHERE t.titleType = 'movie' AND t.startYear IS NOT NULL
) WHERE rank <= 3
ORDER BY startYear, rank
)) AS row_count
UNION ALL
SELECT 'directors_with_most_hits' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT c.director, n.primaryName, c.count
FROM (
  SELECT d.director, count(*) AS count
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  JOIN (SELECT tconst, unnest(string_split(directors, ',')) AS director
        FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL) d ON d.tconst = t.tconst
  WHERE t.titleType = 'movie' AND r.averageRating > 8.0
  GROUP BY d.director
) c JOIN people n ON n.nconst = c.director
WHERE n.primaryProfession IS NOT NULL
ORDER BY c.count DESC, c.director
LIMIT 10
)) AS row_count
UNION ALL
SELECT 'writer_directors' AS question, (SELECT count(*) FROM (
WITH cc AS (SELECT row_number() OVER () AS row_id, * FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL),
d AS (SELECT row_id, unnest(string_split(directors, ',')) AS person FROM cc),
wr AS (SELECT row_id, unnest(string_split(writers, ',')) AS person FROM cc)
SELECT d.person, count(*) AS movie_count
FROM d JOIN wr ON d.row_id = wr.row_id AND d.person = wr.person
GROUP BY d.person
ORDER BY movie_count DESC
)) AS row_count
UNION ALL
SELECT 'director_ratings' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT s.director, n.primaryName, s.movieCount, s.avgRating
FROM (
  SELECT d.director, count(*) AS movieCount,
         sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avgRating
  FROM ct t JOIN ratings r ON t.tconst = r.tconst
  JOIN (SELECT tconst, unnest(string_split(directors, ',')) AS director
        FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL) d ON d.tconst = t.tconst
  WHERE t.titleType = 'movie'
  GROUP BY d.director
) s JOIN people n ON n.nconst = s.director
WHERE s.movieCount >= 5 AND n.primaryProfession IS NOT NULL
ORDER BY s.avgRating DESC NULLS LAST
)) AS row_count
UNION ALL
SELECT 'best_director_per_decade' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT decade, director, primaryName, avgRating, rank FROM (
  SELECT s.decade, s.director, n.primaryName, s.avgRating,
         CAST(rank() OVER (PARTITION BY s.decade ORDER BY s.avgRating DESC NULLS LAST) AS INTEGER) AS rank
  FROM (
    SELECT CAST(floor(t.startYear / 10) * 10 AS INTEGER) AS decade, d.director, count(*) AS n,
           sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avgRating
    FROM ct t JOIN ratings r ON t.tconst = r.tconst
    JOIN (SELECT tconst, unnest(string_split(directors, ',')) AS director
          FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL) d ON d.tconst = t.tconst
    WHERE t.titleType = 'movie' AND t.startYear IS NOT NULL
    GROUP BY 1, 2
  ) s JOIN people n ON n.nconst = s.director
  WHERE s.n >= 3 AND n.primaryProfession IS NOT NULL
) WHERE rank = 1
ORDER BY decade
)) AS row_count
UNION ALL
SELECT 'writer_collaborations' AS question, (SELECT count(*) FROM (
WITH cc AS (SELECT row_id, * FROM (SELECT row_number() OVER () AS row_id, * FROM crew)
            WHERE directors IS NOT NULL AND writers IS NOT NULL),
d AS (SELECT row_id, unnest(string_split(directors, ',')) AS director FROM cc),
wr AS (SELECT row_id, unnest(string_split(writers, ',')) AS writer FROM cc)
SELECT c.writer, n.primaryName, c.director_count
FROM (SELECT wr.writer, count(*) AS director_count FROM wr JOIN d ON wr.row_id = d.row_id GROUP BY wr.writer) c
JOIN people n ON n.nconst = c.writer
WHERE c.director_count > 1 AND n.primaryProfession IS NOT NULL
ORDER BY c.director_count DESC
)) AS row_count
UNION ALL
SELECT 'dual_role_comparison' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT CASE WHEN len(list_intersect(string_split(c.directors, ','), string_split(c.writers, ','))) > 0
            THEN 'Director = Writer' ELSE 'Director ≠ Writer' END AS role_type,
       count(*) AS movie_count,
       sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avg_rating,
       avg(r.numVotes) AS avg_votes
FROM ct t JOIN crew c ON c.tconst = t.tconst JOIN ratings r ON r.tconst = t.tconst
WHERE t.titleType = 'movie' AND c.directors IS NOT NULL AND c.writers IS NOT NULL
GROUP BY 1
ORDER BY 1
)) AS row_count
UNION ALL
SELECT 'director_genre_counts' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT c.director, n.primaryName, c.genre, c.count
FROM (
  SELECT d.director, g.genre, count(*) AS count
  FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM ct) g
  JOIN (SELECT tconst, unnest(string_split(directors, ',')) AS director
        FROM crew WHERE directors IS NOT NULL OR writers IS NOT NULL) d ON d.tconst = g.tconst
  GROUP BY 1, 2
) c JOIN people n ON n.nconst = c.director
WHERE c.count >= 3 AND n.primaryProfession IS NOT NULL
ORDER BY c.count DESC
)) AS row_count
UNION ALL
SELECT 'titles_by_runtime_and_genre' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT * FROM ct
WHERE runtimeMinutes BETWEEN 120 AND 180 AND (strpos(genres, 'Drama') > 0 OR strpos(genres, 'Thriller') > 0)
)) AS row_count
UNION ALL
SELECT 'episodes_by_region' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT a.region, count(*) AS episode_count
FROM episodes e
JOIN ct t ON t.tconst = e.tconst
JOIN akas a ON a.titleId = e.parentTconst
JOIN ratings r ON r.tconst = e.tconst
WHERE regexp_full_match(trim(e.seasonNumber), '[+-]?[0-9]+')
  AND regexp_full_match(trim(e.episodeNumber), '[+-]?[0-9]+')
  AND t.startYear BETWEEN 2000 AND 2020
  AND a.region IS NOT NULL
GROUP BY a.region
)) AS row_count
UNION ALL
SELECT 'episodes_of_matching_series' AS question, (SELECT count(*) FROM (
WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT e.tconst, e.parentTconst, e.seasonNumber, e.episodeNumber,
       t.titleType, t.primaryTitle, t.originalTitle, t.isAdult, t.startYear, t.endYear, t.runtimeMinutes, t.genres
FROM episodes e JOIN ct t ON t.tconst = e.parentTconst
WHERE strpos(t.primaryTitle, 'War') > 0 AND t.startYear BETWEEN 1990 AND 2000
)) AS row_count
UNION ALL
SELECT 'titles_by_director' AS question, (SELECT count(*) FROM (
SELECT c.tconst, c.directors, c.writers,
       n.nconst, n.primaryName, n.birthYear, n.deathYear, n.primaryProfession, n.knownForTitles
FROM crew c JOIN people n ON c.directors = n.nconst
WHERE (c.directors IS NOT NULL OR c.writers IS NOT NULL)
  AND n.primaryProfession IS NOT NULL
  AND n.primaryName LIKE '%Tamsin Whitlock%'
)) AS row_count
UNION ALL
SELECT 'popular_title_akas' AS question, (SELECT count(*) FROM (
SELECT r.tconst, r.averageRating, r.numVotes,
       a.titleId, a.ordering, a.title, a.region, a.language, a.types, a.attributes, a.isOriginalTitle
FROM ratings r JOIN akas a ON a.titleId = r.tconst
WHERE r.numVotes > 100000 AND a.region IS NOT NULL
)) AS row_count
UNION ALL
SELECT 'akas_by_region_language' AS question, (SELECT count(*) FROM (
SELECT region, language, count(*) AS title_count FROM akas WHERE region IS NOT NULL GROUP BY region, language
)) AS row_count
UNION ALL
SELECT 'credits_by_category' AS question, (SELECT count(*) FROM (
SELECT category, count(*) AS entry_count FROM principals GROUP BY category
)) AS row_count
UNION ALL
SELECT 'actor_episode_ranking' AS question, (SELECT count(*) FROM (
SELECT nconst, category, episodeCount,
       CAST(rank() OVER (ORDER BY episodeCount DESC) AS INTEGER) AS rank
FROM (
  SELECT p.nconst, p.category, count(e.episodeNumber) AS episodeCount
  FROM principals p JOIN episodes e ON e.tconst = p.tconst
  WHERE p.category = 'actor'
  GROUP BY p.nconst, p.category
)
)) AS row_count
UNION ALL
SELECT 'most_voted_per_region' AS question, (SELECT count(*) FROM (
SELECT titleId, region, tconst, numVotes, dense_rank FROM (
  SELECT a.titleId, a.region, r.tconst, r.numVotes,
         CAST(dense_rank() OVER (PARTITION BY a.region ORDER BY r.numVotes DESC NULLS LAST) AS INTEGER) AS dense_rank
  FROM akas a JOIN ratings r ON a.titleId = r.tconst
  WHERE a.region IS NOT NULL
) WHERE dense_rank <= 3
)) AS row_count
)
