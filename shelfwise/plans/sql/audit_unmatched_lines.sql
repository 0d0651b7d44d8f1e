-- uses: item_report, price_audit, current_audit_lines
SELECT a.line_id, a.sheet_id, a.line_no, a.vendor, a.upc, a.description,
       EXISTS (
           SELECT 1 FROM item_report r
           WHERE trim(r.scan_code, E' \t\n\r') <> ''
             AND upper(CASE WHEN regexp_full_match(trim(r.scan_code, E' \t\n\r'), '[0-9]+')
                            THEN coalesce(nullif(ltrim(trim(r.scan_code, E' \t\n\r'), '0'), ''), '0')
                            ELSE trim(r.scan_code, E' \t\n\r') END)
               = upper(CASE WHEN regexp_full_match(trim(a.upc, E' \t\n\r'), '[0-9]+')
                            THEN coalesce(nullif(ltrim(trim(a.upc, E' \t\n\r'), '0'), ''), '0')
                            ELSE trim(a.upc, E' \t\n\r') END)
       ) AS near_match
FROM current_audit_lines a
WHERE NOT a.matched AND a.upc IS NOT NULL AND trim(a.upc, E' \t\n\r') <> ''
