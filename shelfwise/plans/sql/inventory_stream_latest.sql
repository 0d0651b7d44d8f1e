-- uses: latest_per_scan_code
SELECT * FROM latest_per_scan_code
