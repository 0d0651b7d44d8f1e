-- uses: item_report, price_audit, current_audit_lines
SELECT vendor, count(*) AS n_lines, avg(ratio) AS avg_ratio, max(ratio) AS max_ratio,
       count(*) FILTER (WHERE ratio > 1) AS n_increase, count(*) FILTER (WHERE ratio < 1) AS n_decrease
FROM (
    SELECT vendor, CAST(new_case_cost AS DOUBLE) / CAST(curr_case_cost AS DOUBLE) AS ratio
    FROM current_audit_lines WHERE matched AND curr_case_cost > 0 AND new_case_cost IS NOT NULL
) GROUP BY vendor
