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
)
SELECT column_name, null_cnt FROM (
    SELECT 'ride_id' AS column_name, CAST(count(*) FILTER (WHERE ride_id IS NULL) AS BIGINT) AS null_cnt FROM stg
    UNION ALL SELECT 'rideable_type', CAST(count(*) FILTER (WHERE rideable_type IS NULL) AS BIGINT) FROM stg
    UNION ALL SELECT 'rider_type', CAST(count(*) FILTER (WHERE rider_type IS NULL) AS BIGINT) FROM stg
    UNION ALL SELECT 'started_at', CAST(count(*) FILTER (WHERE started_at IS NULL) AS BIGINT) FROM stg
    UNION ALL SELECT 'ended_at', CAST(count(*) FILTER (WHERE ended_at IS NULL) AS BIGINT) FROM stg
) WHERE null_cnt > 0
