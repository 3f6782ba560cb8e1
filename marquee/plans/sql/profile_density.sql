WITH v AS (
  SELECT 'titles' AS table_name, 'startYear' AS column_name, CAST(startYear AS DOUBLE) AS x FROM titles WHERE startYear IS NOT NULL AND endYear IS NOT NULL AND runtimeMinutes IS NOT NULL
  UNION ALL SELECT 'titles', 'endYear', CAST(endYear AS DOUBLE) FROM titles WHERE startYear IS NOT NULL AND endYear IS NOT NULL AND runtimeMinutes IS NOT NULL
  UNION ALL SELECT 'titles', 'runtimeMinutes', CAST(runtimeMinutes AS DOUBLE) FROM titles WHERE startYear IS NOT NULL AND endYear IS NOT NULL AND runtimeMinutes IS NOT NULL
  UNION ALL SELECT 'ratings', 'averageRating', averageRating FROM ratings WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
  UNION ALL SELECT 'ratings', 'numVotes', CAST(numVotes AS DOUBLE) FROM ratings WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
s AS (
  SELECT table_name, column_name, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
         stddev_samp(x) * pow(count(*), -0.2) AS h
  FROM v GROUP BY 1, 2
  HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
g AS (
  SELECT s.*, CAST(j AS INTEGER) AS point,
         (lo - 3 * h) + j * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS gx
  FROM s, range(200) r(j)
)
SELECT g.table_name, g.column_name, g.point, g.gx AS x,
       sum(exp(-0.5 * ((g.gx - v.x) / g.h) * ((g.gx - v.x) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN v ON v.table_name = g.table_name AND v.column_name = g.column_name
GROUP BY g.table_name, g.column_name, g.point, g.gx, g.n, g.h
