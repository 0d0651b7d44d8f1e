-- uses: item_report
SELECT scan_code, last_sold, zero_mover, ab_cost, ab_retail, ab_margin FROM item_report
