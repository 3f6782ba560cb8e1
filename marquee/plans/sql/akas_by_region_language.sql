SELECT region, language, count(*) AS title_count FROM akas WHERE region IS NOT NULL GROUP BY region, language
