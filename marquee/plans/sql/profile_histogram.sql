WITH v AS (
  SELECT 'titles' AS table_name, 'startYear' AS column_name, CAST(startYear AS DOUBLE) AS x FROM titles WHERE startYear IS NOT NULL AND endYear IS NOT NULL AND runtimeMinutes IS NOT NULL
  UNION ALL SELECT 'titles' AS table_name, 'endYear' AS column_name, CAST(endYear AS DOUBLE) AS x FROM titles WHERE startYear IS NOT NULL AND endYear IS NOT NULL AND runtimeMinutes IS NOT NULL
  UNION ALL SELECT 'titles' AS table_name, 'runtimeMinutes' AS column_name, CAST(runtimeMinutes AS DOUBLE) AS x FROM titles WHERE startYear IS NOT NULL AND endYear IS NOT NULL AND runtimeMinutes IS NOT NULL
  UNION ALL SELECT 'ratings' AS table_name, 'averageRating' AS column_name, CAST(averageRating AS DOUBLE) AS x FROM ratings WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
  UNION ALL SELECT 'ratings' AS table_name, 'numVotes' AS column_name, CAST(numVotes AS DOUBLE) AS x FROM ratings WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
b AS (
  SELECT table_name, column_name,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN 1.0 / 30 ELSE (max(x) - min(x)) / 30 END AS step
  FROM v GROUP BY 1, 2
),
grid AS (
  SELECT b.*, CAST(i AS INTEGER) AS bin FROM b, range(30) r(i)
),
vc AS (
  SELECT table_name, column_name, x, count(*) AS m FROM v GROUP BY 1, 2, 3
),
placed AS (
  SELECT vc.table_name, vc.column_name, vc.m,
         max(g.bin) FILTER (WHERE vc.x >= g.lo + g.bin * g.step) AS bin
  FROM vc JOIN grid g ON g.table_name = vc.table_name AND g.column_name = vc.column_name
  GROUP BY vc.table_name, vc.column_name, vc.x, vc.m
)
SELECT g.table_name, g.column_name, g.bin, g.lo + g.bin * g.step AS lower, g.lo + (g.bin + 1) * g.step AS upper,
       CAST(coalesce(sum(p.m), 0) AS BIGINT) AS count
FROM grid g LEFT JOIN placed p ON p.table_name = g.table_name AND p.column_name = g.column_name AND p.bin = g.bin
GROUP BY g.table_name, g.column_name, g.bin, g.lo, g.step
