SELECT c.tconst, c.directors, c.writers,
       n.nconst, n.primaryName, n.birthYear, n.deathYear, n.primaryProfession, n.knownForTitles
FROM crew c JOIN people n ON c.directors = n.nconst
WHERE (c.directors IS NOT NULL OR c.writers IS NOT NULL)
  AND n.primaryProfession IS NOT NULL
  AND n.primaryName LIKE '%Tamsin Whitlock%'
