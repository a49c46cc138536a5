-- uses: prepare_analysis_ready
SELECT 'sales_daily' AS table_name, count(*) AS n_rows, 6 AS n_columns FROM sales_daily
UNION ALL SELECT 'sku_master', count(*), 6 FROM sku_master
UNION ALL SELECT 'retail_calendar', count(*), 6 FROM retail_calendar
UNION ALL SELECT 'inventory_snapshots', count(*), 6 FROM inventory_snapshots
UNION ALL SELECT 'analysis_ready', count(*), 20 FROM prepare_analysis_ready
