SELECT category, count(*) AS entry_count FROM principals GROUP BY category
