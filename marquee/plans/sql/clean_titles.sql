SELECT * FROM titles WHERE genres IS NOT NULL AND isAdult IN (0, 1)
