SELECT coalesce(strftime(max(_batch_month) + INTERVAL 1 MONTH, '%Y%m'), '202509') AS next_month FROM trip_rows
