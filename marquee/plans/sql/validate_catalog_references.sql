WITH tid AS (SELECT DISTINCT tconst AS id FROM titles),
pid AS (SELECT DISTINCT nconst AS id FROM people),
refs AS (
  SELECT 'ratings.tconst' AS link, 'title' AS kind, tconst AS id FROM ratings
  UNION ALL SELECT 'akas.titleId', 'title', titleId FROM akas
  UNION ALL SELECT 'principals.tconst', 'title', tconst FROM principals
  UNION ALL SELECT 'crew.tconst', 'title', tconst FROM crew
  UNION ALL SELECT 'episodes.tconst', 'title', tconst FROM episodes
  UNION ALL SELECT 'episodes.parentTconst', 'title', parentTconst FROM episodes
  UNION ALL SELECT 'people.knownForTitles', 'title', unnest(string_split(knownForTitles, ',')) FROM people
  UNION ALL SELECT 'principals.nconst', 'person', nconst FROM principals
  UNION ALL SELECT 'crew.directors', 'person', unnest(string_split(directors, ',')) FROM crew
  UNION ALL SELECT 'crew.writers', 'person', unnest(string_split(writers, ',')) FROM crew
)
SELECT link, count(*) AS checked,
       count(*) FILTER (WHERE (kind = 'title' AND id NOT IN (SELECT id FROM tid))
                           OR (kind = 'person' AND id NOT IN (SELECT id FROM pid))) AS orphans
FROM refs WHERE id IS NOT NULL
GROUP BY link
