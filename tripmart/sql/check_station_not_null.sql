WITH
sstg AS (
    SELECT short_name AS station_id, station_id AS gbfs_station_id, name AS station_name, region_id, capacity,
        is_charging, lat AS station_lat, lon AS station_lng, _feed_last_updated, _snapshot_date, _loaded_at
    FROM station_rows
)
SELECT * FROM (
    SELECT 'station_id' AS column_name, _snapshot_date, CAST(count(*) FILTER (WHERE station_id IS NULL) AS BIGINT) AS null_cnt FROM sstg GROUP BY _snapshot_date
    UNION ALL SELECT 'gbfs_station_id', _snapshot_date, CAST(count(*) FILTER (WHERE gbfs_station_id IS NULL) AS BIGINT) FROM sstg GROUP BY _snapshot_date
    UNION ALL SELECT 'capacity', _snapshot_date, CAST(count(*) FILTER (WHERE capacity IS NULL) AS BIGINT) FROM sstg GROUP BY _snapshot_date
) WHERE null_cnt > 0
