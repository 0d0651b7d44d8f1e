SELECT vendor, CAST(received_at AS DATE) AS received_day, count(*) AS n_lines, count(DISTINCT sheet_id) AS n_sheets,
       count(*) FILTER (WHERE effective_date < CAST(received_at AS DATE)) AS n_late
FROM price_sheet_lines GROUP BY ALL
