WITH n AS (
  SELECT parentTconst, CAST(trim(seasonNumber) AS INTEGER) AS season, CAST(trim(episodeNumber) AS INTEGER) AS ep
  FROM episodes
  WHERE regexp_full_match(trim(seasonNumber), '[+-]?[0-9]+') AND regexp_full_match(trim(episodeNumber), '[+-]?[0-9]+')
)
SELECT parentTconst, season, count(DISTINCT ep) AS episodes, max(ep) AS max_episode,
       max(ep) - count(DISTINCT ep) AS missing
FROM n WHERE ep >= 1
GROUP BY parentTconst, season
