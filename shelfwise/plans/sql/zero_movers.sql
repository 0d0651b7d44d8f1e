-- uses: item_report
SELECT scan_code, upc, name, department, sub_dept, disco, last_sold,
       CAST(DATE '2025-11-01' - last_sold AS INTEGER) AS days_unsold
FROM item_report WHERE zero_mover = 'Yes'
