WITH
sstg AS (
    SELECT short_name AS station_id, station_id AS gbfs_station_id, name AS station_name, region_id, capacity,
        is_charging, lat AS station_lat, lon AS station_lng, _feed_last_updated, _snapshot_date, _loaded_at
    FROM station_rows
),
usable AS (
    SELECT _snapshot_date, row_number() OVER (ORDER BY _snapshot_date) AS date_idx FROM (
        SELECT _snapshot_date FROM sstg WHERE station_id IS NOT NULL
        GROUP BY _snapshot_date HAVING count(*) = count(DISTINCT station_id)
    )
),
snap AS (
    SELECT s.station_id, s.gbfs_station_id, s.station_name, s.region_id, s.capacity, s.is_charging,
        s.station_lat, s.station_lng, s._snapshot_date, u.date_idx
    FROM sstg s JOIN usable u USING (_snapshot_date) WHERE s.station_id IS NOT NULL
),
flagged AS (
    SELECT *, CASE WHEN lag(date_idx) OVER w IS NULL OR lag(date_idx) OVER w <> date_idx - 1
        OR station_name IS DISTINCT FROM lag(station_name) OVER w
        OR region_id IS DISTINCT FROM lag(region_id) OVER w
        OR capacity IS DISTINCT FROM lag(capacity) OVER w
        OR is_charging IS DISTINCT FROM lag(is_charging) OVER w
        OR station_lat IS DISTINCT FROM lag(station_lat) OVER w
        OR station_lng IS DISTINCT FROM lag(station_lng) OVER w THEN 1 ELSE 0 END AS _start
    FROM snap WINDOW w AS (PARTITION BY station_id ORDER BY date_idx)
),
numbered AS (
    SELECT *, sum(_start) OVER (PARTITION BY station_id ORDER BY date_idx ROWS UNBOUNDED PRECEDING) AS _version
    FROM flagged
),
spans AS (
    SELECT station_id, _version, min(date_idx) AS first_idx, max(date_idx) AS last_idx FROM numbered GROUP BY ALL
),
versions AS (
    SELECT n.station_id, n.gbfs_station_id, n.station_name, n.region_id, n.capacity, n.is_charging,
        n.station_lat, n.station_lng,
        timezone('UTC', CAST(n._snapshot_date AS TIMESTAMP)) AS valid_from,
        coalesce(timezone('UTC', CAST(c._snapshot_date AS TIMESTAMP)), TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to
    FROM spans s
    JOIN numbered n ON n.station_id = s.station_id AND n.date_idx = s.first_idx
    LEFT JOIN usable c ON c.date_idx = s.last_idx + 1
),
stg_raw AS (
    SELECT *, least(timezone('UTC', timezone('America/New_York', started_at)), timezone('UTC', timezone('America/New_York', started_at - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR) AS _start_utc, least(timezone('UTC', timezone('America/New_York', ended_at)), timezone('UTC', timezone('America/New_York', ended_at - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR) AS _end_utc
    FROM trip_rows
),
stg AS (
    SELECT
        ride_id, start_station_id, end_station_id, rideable_type, member_casual AS rider_type,
        start_station_name, end_station_name, start_lat, start_lng, end_lat, end_lng,
        started_at AS started_at_local,
        timezone('UTC', _start_utc) AS started_at,
        ended_at AS ended_at_local,
        timezone('UTC', CASE WHEN epoch_us(_end_utc) - epoch_us(_start_utc) < 0
              AND epoch_us(_end_utc) - epoch_us(_start_utc) > -3600000000
             THEN _end_utc + INTERVAL 1 HOUR ELSE _end_utc END) AS ended_at,
        (epoch_us(_end_utc) - epoch_us(_start_utc) < 0
          AND epoch_us(_end_utc) - epoch_us(_start_utc) > -3600000000) AS is_dst_adjusted,
        _source_file, _batch_month, _loaded_at
    FROM stg_raw
),
known AS (
    SELECT DISTINCT station_id FROM (
        SELECT start_station_id AS station_id FROM stg
        UNION ALL
        SELECT end_station_id FROM stg
    ) WHERE regexp_full_match(station_id, '[0-9]+\.[0-9]{2}')
),
kept AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ride_id ORDER BY _batch_month DESC, _source_file DESC, ride_id DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, rideable_type DESC NULLS LAST, rider_type DESC NULLS LAST, start_station_name DESC NULLS LAST, end_station_name DESC NULLS LAST, start_lat DESC NULLS LAST, start_lng DESC NULLS LAST, end_lat DESC NULLS LAST, end_lng DESC NULLS LAST, started_at_local DESC NULLS LAST, started_at DESC NULLS LAST, ended_at_local DESC NULLS LAST, ended_at DESC NULLS LAST, is_dst_adjusted DESC NULLS LAST, _loaded_at DESC NULLS LAST) AS _rn
        FROM stg
    ) WHERE _rn = 1
),
dedup AS (
    SELECT ride_id, CASE WHEN regexp_full_match(start_station_id, '[0-9]+\.[0-9]') AND start_station_id || '0' IN (SELECT station_id FROM known) THEN start_station_id || '0' ELSE start_station_id END AS start_station_id, CASE WHEN regexp_full_match(end_station_id, '[0-9]+\.[0-9]') AND end_station_id || '0' IN (SELECT station_id FROM known) THEN end_station_id || '0' ELSE end_station_id END AS end_station_id,
        rideable_type, rider_type, start_station_name, end_station_name, start_lat, start_lng, end_lat, end_lng,
        started_at_local, started_at, ended_at_local, ended_at, is_dst_adjusted, _source_file, _batch_month, _loaded_at
    FROM kept
),
events AS (
    SELECT ride_id, 'start' AS side, start_station_id AS station_id, start_station_name AS station_name,
        start_lat AS station_lat, start_lng AS station_lng, started_at AS event_at
    FROM dedup WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT ride_id, 'end', end_station_id, end_station_name, end_lat, end_lng, ended_at
    FROM dedup WHERE end_station_id IS NOT NULL
),
from_trips AS (
    SELECT station_id, station_name, station_lat, station_lng, first_trip_at, last_trip_at FROM (
        SELECT station_id, station_name, station_lat, station_lng,
            min(event_at) OVER (PARTITION BY station_id) AS first_trip_at,
            max(event_at) OVER (PARTITION BY station_id) AS last_trip_at,
            row_number() OVER (PARTITION BY station_id ORDER BY event_at DESC NULLS LAST,
                station_name ASC NULLS FIRST, station_lat ASC NULLS FIRST, station_lng ASC NULLS FIRST) AS _rn
        FROM events
    ) WHERE _rn = 1
),
hist AS (
    SELECT md5(concat_ws('-', coalesce(station_id, '_dbt_utils_surrogate_key_null_'),
            coalesce(strftime(timezone('UTC', valid_from), '%Y-%m-%d %H:%M:%S') || '+00', '_dbt_utils_surrogate_key_null_')))
            AS station_version_key,
        station_id, gbfs_station_id, station_name, region_id, capacity, is_charging, station_lat, station_lng,
        valid_from, valid_to, is_in_gbfs, valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00' AS is_current
    FROM (
        SELECT station_id, gbfs_station_id, station_name, region_id, capacity, is_charging, station_lat, station_lng,
            CASE WHEN row_number() OVER (PARTITION BY station_id ORDER BY valid_from) = 1
                 THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE valid_from END AS valid_from,
            valid_to, true AS is_in_gbfs
        FROM versions
        UNION ALL
        SELECT t.station_id, NULL, t.station_name, NULL, NULL, NULL, t.station_lat, t.station_lng,
            TIMESTAMPTZ '1900-01-01 00:00:00+00', TIMESTAMPTZ '9999-12-31 00:00:00+00', false
        FROM from_trips t
        WHERE NOT EXISTS (SELECT 1 FROM versions v WHERE v.station_id = t.station_id)
    )
)
SELECT * FROM hist
