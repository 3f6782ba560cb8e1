SELECT title, region, language, types FROM akas
WHERE region IS NOT NULL AND language = 'fr' AND title IS NOT NULL
