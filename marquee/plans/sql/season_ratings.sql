SELECT e.parentTconst, CAST(trim(e.seasonNumber) AS INTEGER) AS season, count(*) AS episodes,
       count(r.tconst) AS rated_episodes,
       sum(round(r.averageRating * 10))::DOUBLE / (10 * count(r.averageRating)) AS avg_rating
FROM episodes e LEFT JOIN ratings r ON r.tconst = e.tconst
WHERE regexp_full_match(trim(e.seasonNumber), '[+-]?[0-9]+')
GROUP BY 1, 2
