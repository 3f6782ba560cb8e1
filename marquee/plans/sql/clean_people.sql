SELECT * FROM people WHERE primaryProfession IS NOT NULL
