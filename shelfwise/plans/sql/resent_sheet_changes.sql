SELECT sheet_id, line_no, n_versions, costs[1] AS first_case_cost, costs[-1] AS last_case_cost,
       retails[1] AS first_unit_retail, retails[-1] AS last_unit_retail,
       costs[1] IS DISTINCT FROM costs[-1] OR retails[1] IS DISTINCT FROM retails[-1] AS changed
FROM (
    SELECT sheet_id, line_no, count(*) AS n_versions,
           list(new_case_cost ORDER BY received_at, line_id) AS costs,
           list(new_unit_retail ORDER BY received_at, line_id) AS retails
    FROM price_sheet_lines GROUP BY sheet_id, line_no HAVING count(*) >= 2
)
