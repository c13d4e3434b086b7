WITH
sstg AS (
    SELECT short_name AS station_id, station_id AS gbfs_station_id, name AS station_name, region_id, capacity,
        is_charging, lat AS station_lat, lon AS station_lng, _feed_last_updated, _snapshot_date, _loaded_at
    FROM station_rows
)
SELECT CAST(d AS DATE) AS missing_date,
    CAST(CAST(d AS DATE) - (SELECT max(_snapshot_date) FROM sstg WHERE _snapshot_date < CAST(t.d AS DATE)) AS BIGINT) AS days_since_previous
FROM range((SELECT CAST(min(_snapshot_date) AS TIMESTAMP) FROM sstg), (SELECT CAST(max(_snapshot_date) AS TIMESTAMP) FROM sstg), INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT _snapshot_date FROM sstg)
