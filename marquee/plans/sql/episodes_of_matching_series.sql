WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT e.tconst, e.parentTconst, e.seasonNumber, e.episodeNumber,
       t.titleType, t.primaryTitle, t.originalTitle, t.isAdult, t.startYear, t.endYear, t.runtimeMinutes, t.genres
FROM episodes e JOIN ct t ON t.tconst = e.parentTconst
WHERE strpos(t.primaryTitle, 'War') > 0 AND t.startYear BETWEEN 1990 AND 2000
