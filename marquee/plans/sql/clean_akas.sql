SELECT * FROM akas WHERE region IS NOT NULL
