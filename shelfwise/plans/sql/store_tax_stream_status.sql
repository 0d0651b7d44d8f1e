-- uses: store_tax_status
SELECT * FROM store_tax_status
