SELECT DISTINCT * FROM reviews WHERE page IN (1, 2)
