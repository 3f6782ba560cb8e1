SELECT titleId, region, tconst, numVotes, dense_rank FROM (
  SELECT a.titleId, a.region, r.tconst, r.numVotes,
         CAST(dense_rank() OVER (PARTITION BY a.region ORDER BY r.numVotes DESC NULLS LAST) AS INTEGER) AS dense_rank
  FROM akas a JOIN ratings r ON a.titleId = r.tconst
  WHERE a.region IS NOT NULL
) WHERE dense_rank <= 3
