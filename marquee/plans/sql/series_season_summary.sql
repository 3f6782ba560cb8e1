SELECT e.parentTconst, t.primaryTitle, count(*) AS episodes,
       count(DISTINCT CASE WHEN regexp_full_match(trim(e.seasonNumber), '[+-]?[0-9]+') THEN CAST(trim(e.seasonNumber) AS INTEGER) END) AS seasons,
       max(CASE WHEN regexp_full_match(trim(e.seasonNumber), '[+-]?[0-9]+') THEN CAST(trim(e.seasonNumber) AS INTEGER) END) AS max_season,
       count(r.tconst) AS rated_episodes,
       sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avg_episode_rating
FROM episodes e
JOIN titles t ON t.tconst = e.parentTconst
LEFT JOIN ratings r ON r.tconst = e.tconst
GROUP BY e.parentTconst, t.primaryTitle
