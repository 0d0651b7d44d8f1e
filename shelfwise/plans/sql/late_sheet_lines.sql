SELECT vendor, count(*) AS n_lines, count(effective_date) AS n_dated,
       count(*) FILTER (WHERE CAST(received_at AS DATE) > effective_date) AS n_late,
       CAST(max(CASE WHEN CAST(received_at AS DATE) > effective_date THEN CAST(received_at AS DATE) - effective_date END) AS INTEGER) AS max_days_late
FROM price_sheet_lines GROUP BY vendor
