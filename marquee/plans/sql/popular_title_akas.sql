SELECT r.tconst, r.averageRating, r.numVotes,
       a.titleId, a.ordering, a.title, a.region, a.language, a.types, a.attributes, a.isOriginalTitle
FROM ratings r JOIN akas a ON a.titleId = r.tconst
WHERE r.numVotes > 100000 AND a.region IS NOT NULL
