SELECT nconst, category, episodeCount,
       CAST(rank() OVER (ORDER BY episodeCount DESC) AS INTEGER) AS rank
FROM (
  SELECT p.nconst, p.category, count(e.episodeNumber) AS episodeCount
  FROM principals p JOIN episodes e ON e.tconst = p.tconst
  WHERE p.category = 'actor'
  GROUP BY p.nconst, p.category
)
