WITH d AS (
  SELECT tconst, CAST(computed_at AT TIME ZONE 'UTC' AS DATE) AS day, max(numVotes) AS votes
  FROM rating_feed WHERE numVotes IS NOT NULL GROUP BY 1, 2
),
g AS (SELECT tconst, day, votes - lag(votes) OVER (PARTITION BY tconst ORDER BY day) AS gain FROM d)
SELECT t.titleType, CAST(date_trunc('month', g.day) AS DATE) AS month, CAST(sum(g.gain) AS BIGINT) AS vote_gain
FROM g LEFT JOIN titles t USING (tconst) WHERE g.gain IS NOT NULL GROUP BY 1, 2
