SELECT tconst, billing, nconst, category, characters FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tconst ORDER BY CAST(ordering AS BIGINT)) AS INTEGER) AS billing
  FROM (SELECT DISTINCT tconst, ordering, nconst, category, characters FROM principals
        WHERE category IN ('actor', 'actress', 'self'))
) WHERE billing <= 3
