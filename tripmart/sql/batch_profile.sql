SELECT _batch_month, CAST(count(*) AS BIGINT) AS rows_cnt,
    CAST(count(DISTINCT ride_id) AS BIGINT) AS distinct_rides, CAST(count(DISTINCT _source_file) AS BIGINT) AS files_cnt,
    CAST(count(*) FILTER (WHERE start_station_id IS NULL) AS BIGINT) AS null_start_cnt,
    CAST(count(*) FILTER (WHERE end_station_id IS NULL) AS BIGINT) AS null_end_cnt,
    CAST(count(*) FILTER (WHERE regexp_full_match(start_station_id, '[0-9]+\.[0-9]'))
       + count(*) FILTER (WHERE regexp_full_match(end_station_id, '[0-9]+\.[0-9]')) AS BIGINT) AS short_id_cnt,
    min(started_at) AS min_started_at, max(ended_at) AS max_ended_at
FROM trip_rows GROUP BY _batch_month
