-- uses: item_report
SELECT department, count(*) AS n_items, count(*) FILTER (WHERE zero_mover = 'Yes') AS n_zero_movers,
       count(*) FILTER (WHERE last_sold IS NULL) AS n_never_sold, count(*) FILTER (WHERE disco = 1) AS n_discontinued,
       count(*) FILTER (WHERE zero_mover = 'Yes') / count(*) AS zero_share
FROM item_report GROUP BY department
