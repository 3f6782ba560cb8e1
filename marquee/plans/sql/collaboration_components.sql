WITH RECURSIVE c AS (SELECT DISTINCT tconst, nconst FROM principals),
links AS (
  SELECT DISTINCT a.nconst AS src, b.nconst AS dst FROM c a JOIN c b ON a.tconst = b.tconst
),
lab(nconst, component) USING KEY (nconst) AS (
  SELECT DISTINCT nconst, nconst FROM c
  UNION
  SELECT l.src, min(x.component)
  FROM lab x JOIN links l ON l.dst = x.nconst
  JOIN recurring.lab cur ON cur.nconst = l.src
  GROUP BY l.src, cur.component
  HAVING min(x.component) < cur.component
)
SELECT nconst, component, count(*) OVER (PARTITION BY component) AS size FROM lab
