-- uses: item_report, price_audit, current_audit_lines
SELECT vendor, count(DISTINCT sheet_id) AS n_sheets, count(*) AS n_lines, count(*) FILTER (WHERE matched) AS n_matched,
       avg(curr_gm) AS avg_curr_gm, avg(new_gm) AS avg_new_gm, count(*) FILTER (WHERE new_gm < curr_gm) AS n_margin_down
FROM current_audit_lines GROUP BY vendor
