-- uses: item_report, price_audit
SELECT * FROM price_audit
WHERE line_id IN (
    SELECT line_id FROM price_sheet_lines
    QUALIFY row_number() OVER (PARTITION BY sheet_id, line_no ORDER BY received_at DESC, line_id DESC) = 1
)
