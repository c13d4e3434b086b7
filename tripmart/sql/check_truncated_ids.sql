WITH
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
)
SELECT a.station_id, b.station_id AS twin_station_id FROM
    (SELECT DISTINCT station_id FROM (SELECT start_station_id AS station_id FROM dedup UNION ALL SELECT end_station_id FROM dedup) WHERE station_id IS NOT NULL) a
    JOIN (SELECT DISTINCT station_id FROM (SELECT start_station_id AS station_id FROM dedup UNION ALL SELECT end_station_id FROM dedup) WHERE station_id IS NOT NULL) b
    ON a.station_id || '0' = b.station_id
WHERE regexp_full_match(a.station_id, '[0-9]+\.[0-9]')
