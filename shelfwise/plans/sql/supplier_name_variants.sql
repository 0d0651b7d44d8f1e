WITH names AS (
    SELECT ven_companyname AS raw, 1 AS inv, 0 AS sheet FROM inventory_master WHERE ven_companyname IS NOT NULL
    UNION ALL SELECT vendor, 0, 1 FROM price_sheet_lines WHERE vendor IS NOT NULL
), normed AS (
    SELECT raw, inv, sheet,
           lower(regexp_replace(regexp_replace(trim(raw, E' \t\n\r'), '\s+', ' ', 'g'), '\.$', '')) AS norm_name
    FROM names
)
SELECT norm_name, list_sort(list(DISTINCT raw)) AS variants, sum(inv) AS n_inventory_rows, sum(sheet) AS n_sheet_lines
FROM normed WHERE norm_name <> ''
GROUP BY norm_name HAVING count(DISTINCT raw) >= 2
