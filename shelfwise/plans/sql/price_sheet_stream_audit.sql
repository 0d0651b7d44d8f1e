-- uses: item_report, price_audit, current_price_audit
SELECT * FROM current_price_audit
