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
)
SELECT event_id, tconst, averageRating, numVotes, computed_at, first_arrived_at, deliveries FROM ev
