WITH RECURSIVE c AS (SELECT DISTINCT tconst, nconst FROM principals),
links AS (SELECT DISTINCT a.nconst AS src, b.nconst AS dst FROM c a JOIN c b ON a.tconst = b.tconst AND a.nconst <> b.nconst),
walk(nconst, distance) USING KEY (nconst) AS (
  SELECT DISTINCT nconst, 0 FROM c WHERE nconst = 'nm0000042'
  UNION
  SELECT l.dst, min(w.distance) + 1
  FROM walk w JOIN links l ON l.src = w.nconst
  LEFT JOIN recurring.walk seen ON seen.nconst = l.dst
  WHERE seen.nconst IS NULL
  GROUP BY l.dst
)
SELECT nconst, CAST(distance AS INTEGER) AS distance FROM walk
