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
flow_events AS (
    SELECT start_station_id AS station_id, started_date_local AS date_day, true AS is_dep, rider_type, rideable_type
    FROM fct WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id, CAST(ended_at_local AS DATE), false, rider_type, rideable_type
    FROM fct WHERE end_station_id IS NOT NULL
),
fsd AS (
    SELECT station_id, date_day,
        CAST(count(*) FILTER (WHERE is_dep) AS BIGINT) AS departures_cnt,
        CAST(count(*) FILTER (WHERE is_dep AND rider_type = 'member') AS BIGINT) AS member_departures_cnt,
        CAST(count(*) FILTER (WHERE is_dep AND rider_type = 'casual') AS BIGINT) AS casual_departures_cnt,
        CAST(count(*) FILTER (WHERE is_dep AND rideable_type = 'electric_bike') AS BIGINT) AS electric_departures_cnt,
        CAST(count(*) FILTER (WHERE NOT is_dep) AS BIGINT) AS arrivals_cnt,
        CAST(count(*) FILTER (WHERE NOT is_dep AND rider_type = 'member') AS BIGINT) AS member_arrivals_cnt,
        CAST(count(*) FILTER (WHERE NOT is_dep AND rider_type = 'casual') AS BIGINT) AS casual_arrivals_cnt,
        CAST(count(*) FILTER (WHERE NOT is_dep AND rideable_type = 'electric_bike') AS BIGINT) AS electric_arrivals_cnt,
        CAST(count(*) FILTER (WHERE NOT is_dep) - count(*) FILTER (WHERE is_dep) AS BIGINT) AS net_flow
    FROM flow_events GROUP BY station_id, date_day
)
SELECT CAST(row_number() OVER (ORDER BY net_flow_sum, station_id) AS BIGINT) AS rank,
    station_id, net_flow_sum, departures_sum, arrivals_sum
FROM (
    SELECT station_id, CAST(sum(net_flow) AS BIGINT) AS net_flow_sum,
        CAST(sum(departures_cnt) AS BIGINT) AS departures_sum, CAST(sum(arrivals_cnt) AS BIGINT) AS arrivals_sum
    FROM fsd GROUP BY station_id
)
QUALIFY rank <= 20
