SELECT * FROM episodes
WHERE tconst IS NOT NULL AND parentTconst IS NOT NULL AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
