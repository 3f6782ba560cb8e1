SELECT *, (SELECT count(*) FROM titles) AS total_rows FROM titles ORDER BY tconst LIMIT 10
