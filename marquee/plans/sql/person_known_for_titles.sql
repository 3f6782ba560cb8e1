SELECT DISTINCT k.nconst, k.primaryName, t.tconst, t.primaryTitle, t.startYear
FROM (SELECT nconst, primaryName, unnest(string_split(knownForTitles, ',')) AS tconst FROM people) k
JOIN titles t ON t.tconst = k.tconst
