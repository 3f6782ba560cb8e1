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
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY computed_at DESC, event_id DESC) AS pick FROM ev
  ) WHERE pick = 1
)
SELECT coalesce(r.tconst, n.tconst) AS tconst,
       CASE WHEN n.tconst IS NOT NULL THEN n.averageRating ELSE r.averageRating END AS averageRating,
       CASE WHEN n.tconst IS NOT NULL THEN n.numVotes ELSE r.numVotes END AS numVotes,
       n.computed_at AS updated_at
FROM ratings r FULL OUTER JOIN newest n ON n.tconst = r.tconst
