SELECT profession, count(*) AS people
FROM (
  SELECT DISTINCT nconst, unnest(string_split(primaryProfession, ',')) AS profession
  FROM people WHERE primaryProfession IS NOT NULL
)
GROUP BY profession
ORDER BY people DESC, profession
