SELECT titleId, region, title FROM (
  SELECT titleId, region, title,
         row_number() OVER (PARTITION BY titleId, region
                            ORDER BY CASE WHEN strpos(coalesce(types, ''), 'display') > 0 THEN 0 ELSE 1 END,
                                     CAST(ordering AS BIGINT), title) AS pick
  FROM akas WHERE region IS NOT NULL AND title IS NOT NULL
) WHERE pick = 1
