WITH
sstg AS (
    SELECT short_name AS station_id, station_id AS gbfs_station_id, name AS station_name, region_id, capacity,
        is_charging, lat AS station_lat, lon AS station_lng, _feed_last_updated, _snapshot_date, _loaded_at
    FROM station_rows
),
cur AS (
    SELECT station_id, gbfs_station_id, station_name, region_id, capacity, is_charging, station_lat, station_lng,
        _snapshot_date
    FROM sstg WHERE _snapshot_date = (SELECT max(_snapshot_date) FROM sstg)
)
SELECT * FROM cur
