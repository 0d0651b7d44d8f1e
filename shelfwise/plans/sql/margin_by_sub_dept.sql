-- uses: item_report
SELECT store, sub_dept, count(*) AS n_items, count(m) AS n_priced, avg(m) AS avg_margin,
       min(m) AS min_margin, max(m) AS max_margin, count(*) FILTER (WHERE m < 0) AS n_negative
FROM (
    SELECT 'ab' AS store, sub_dept, ab_margin AS m FROM item_report
    UNION ALL SELECT 'vic', sub_dept, vic_margin FROM item_report
    UNION ALL SELECT 'ptc', sub_dept, ptc_margin FROM item_report
) GROUP BY ALL
