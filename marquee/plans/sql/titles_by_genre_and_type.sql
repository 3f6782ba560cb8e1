WITH ct AS (SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1))
SELECT genre, titleType, count(*) AS count
FROM (SELECT unnest(string_split(genres, ',')) AS genre, titleType FROM ct WHERE titleType IS NOT NULL)
GROUP BY genre, titleType ORDER BY genre, count DESC
