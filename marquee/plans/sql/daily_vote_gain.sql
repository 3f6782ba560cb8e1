WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY event_id
                            ORDER BY arrived_at, tconst NULLS FIRST, averageRating NULLS FIRST,
                                     numVotes NULLS FIRST, computed_at NULLS FIRST) AS delivery,
         count(*) OVER (PARTITION BY event_id) AS deliveries
  FROM rating_feed
),
ev AS (
  SELECT event_id, tconst, averageRating, numVotes,
         CAST(computed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS computed_at,
         CAST(arrived_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_arrived_at,
         deliveries
  FROM ranked WHERE delivery = 1
),
d AS (
  SELECT tconst, CAST(computed_at AS DATE) AS day, count(*) AS snapshots, max(numVotes) AS max_votes
  FROM ev GROUP BY 1, 2
)
SELECT d.tconst, d.day, d.snapshots, d.max_votes,
       CAST(d.max_votes AS BIGINT) - (
         SELECT p.max_votes FROM d p
         WHERE p.tconst = d.tconst AND p.day < d.day AND p.max_votes IS NOT NULL
         ORDER BY p.day DESC LIMIT 1
       ) AS vote_gain
FROM d
