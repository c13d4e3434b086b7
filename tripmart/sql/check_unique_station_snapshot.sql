WITH
sstg AS (
    SELECT short_name AS station_id, station_id AS gbfs_station_id, name AS station_name, region_id, capacity,
        is_charging, lat AS station_lat, lon AS station_lng, _feed_last_updated, _snapshot_date, _loaded_at
    FROM station_rows
)
SELECT station_id, _snapshot_date, CAST(count(*) AS BIGINT) AS n_rows FROM sstg GROUP BY ALL HAVING count(*) > 1
