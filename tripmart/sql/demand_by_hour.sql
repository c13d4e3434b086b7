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
),
enr_h AS (
    SELECT *,
        trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) / 60.0 AS _dur,
        sin((end_lat * 0.017453292519943295 - start_lat * 0.017453292519943295) / 2.0) * sin((end_lat * 0.017453292519943295 - start_lat * 0.017453292519943295) / 2.0)
          + cos(start_lat * 0.017453292519943295) * cos(end_lat * 0.017453292519943295)
            * sin((end_lng * 0.017453292519943295 - start_lng * 0.017453292519943295) / 2.0) * sin((end_lng * 0.017453292519943295 - start_lng * 0.017453292519943295) / 2.0) AS _h
    FROM dedup
),
enriched AS (
    SELECT ride_id, start_station_id, end_station_id, rideable_type, rider_type,
        start_station_name, end_station_name, start_lat, start_lng, end_lat, end_lng,
        _dur AS duration_minutes,
        12742.02 * asin(sqrt(CASE WHEN _h > 1.0 THEN 1.0 ELSE _h END)) AS distance_km,
        end_station_id IS NOT NULL AS has_end_station,
        coalesce(start_station_id = end_station_id, false) AS is_round_trip,
        _dur > 1440 AS is_over_24h,
        is_dst_adjusted,
        CAST(started_at_local AS DATE) AS started_date_local,
        CAST(ended_at_local AS DATE) AS ended_date_local,
        CAST(hour(started_at_local) AS BIGINT) AS started_hour_local,
        started_at_local, started_at, ended_at_local, ended_at, _batch_month
    FROM enr_h
),
fct AS (SELECT ride_id, start_station_id, end_station_id, rideable_type, rider_type, duration_minutes, distance_km, has_end_station, is_round_trip, is_over_24h, is_dst_adjusted, started_date_local, started_hour_local, started_at_local, started_at, ended_at_local, ended_at, _batch_month FROM enriched),
dates AS (
    SELECT CAST(d AS DATE) AS date_day,
        CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter, CAST(month(d) AS BIGINT) AS month,
        monthname(d) AS month_name, CAST(weekofyear(d) AS BIGINT) AS iso_week,
        CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week, dayname(d) AS day_name,
        dayofweek(d) IN (0, 6) AS is_weekend,
        CAST(date_trunc('month', d) AS DATE) AS month_start_date,
        CAST(date_trunc('week', d) AS DATE) AS week_start_date
    FROM range(DATE '2025-01-01',
               CAST(CAST(timezone('America/New_York', now()) AS DATE) + INTERVAL 1 YEAR AS DATE),
               INTERVAL 1 DAY) t(d)
),
hourly AS (
    SELECT f.started_date_local AS date_day, f.started_hour_local AS hour_of_day, f.rider_type, f.rideable_type,
        d.month_start_date, d.day_name, d.day_of_week, d.is_weekend,
        CAST(count(*) AS BIGINT) AS trips_cnt,
        CAST(count(*) FILTER (WHERE f.is_over_24h = false) AS BIGINT) AS trips_under_24h_cnt,
        coalesce(sum(CAST(round(f.duration_minutes * 60) AS BIGINT)) FILTER (WHERE f.is_over_24h = false), 0) / 60.0
            AS duration_minutes_under_24h_sum,
        CAST(count(*) FILTER (WHERE f.is_round_trip) AS BIGINT) AS round_trips_cnt
    FROM fct f JOIN dates d ON f.started_date_local = d.date_day
    GROUP BY ALL
)
SELECT is_weekend, hour_of_day,
    CAST(sum(trips_cnt) AS BIGINT) AS trips_cnt,
    CASE WHEN sum(trips_under_24h_cnt) > 0 THEN sum(CAST(round(duration_minutes_under_24h_sum * 60) AS BIGINT)) / 60.0 / sum(trips_under_24h_cnt) END AS avg_duration_minutes,
    coalesce(sum(trips_cnt) FILTER (WHERE rider_type = 'member'), 0) / sum(trips_cnt) AS member_share,
    coalesce(sum(trips_cnt) FILTER (WHERE rideable_type = 'electric_bike'), 0) / sum(trips_cnt) AS electric_share,
    sum(round_trips_cnt) / sum(trips_cnt) AS round_trip_share
FROM hourly GROUP BY ALL
