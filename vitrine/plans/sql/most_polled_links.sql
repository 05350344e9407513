SELECT link, count(*) AS est_rows, (SELECT count(*) FROM produtos) AS total_rows
FROM produtos
GROUP BY link
HAVING count(*) * 1000 >= (SELECT count(*) FROM produtos)
