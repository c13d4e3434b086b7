SELECT _batch_month, months_late, CAST(count(*) AS BIGINT) AS rows_cnt FROM (
    SELECT _batch_month, CAST((year(_batch_month) * 12 + month(_batch_month)) - (year(ended_at) * 12 + month(ended_at)) AS BIGINT) AS months_late
    FROM trip_rows) WHERE months_late >= 1 GROUP BY ALL
