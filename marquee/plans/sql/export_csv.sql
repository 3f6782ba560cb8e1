SELECT tconst, titleType, primaryTitle, originalTitle,
       CAST(isAdult AS VARCHAR) AS isAdult, CAST(startYear AS VARCHAR) AS startYear,
       CAST(endYear AS VARCHAR) AS endYear, CAST(runtimeMinutes AS VARCHAR) AS runtimeMinutes, genres
FROM titles
