SELECT 'trips' AS source, max(_loaded_at) AS max_loaded_at,
    (epoch(TIMESTAMPTZ '2026-06-10 00:00:00+00') - epoch(max(_loaded_at))) / 3600.0 AS age_hours,
    CASE WHEN max(_loaded_at) IS NULL THEN 'error'
         WHEN (epoch(TIMESTAMPTZ '2026-06-10 00:00:00+00') - epoch(max(_loaded_at))) / 3600.0 > 75 * 24 THEN 'error'
         WHEN (epoch(TIMESTAMPTZ '2026-06-10 00:00:00+00') - epoch(max(_loaded_at))) / 3600.0 > 45 * 24 THEN 'warn' ELSE 'pass' END AS status
FROM trip_rows
UNION ALL
SELECT 'stations', max(_loaded_at),
    (epoch(TIMESTAMPTZ '2026-06-10 00:00:00+00') - epoch(max(_loaded_at))) / 3600.0,
    CASE WHEN max(_loaded_at) IS NULL THEN 'error'
         WHEN (epoch(TIMESTAMPTZ '2026-06-10 00:00:00+00') - epoch(max(_loaded_at))) / 3600.0 > 4 * 24 THEN 'error'
         WHEN (epoch(TIMESTAMPTZ '2026-06-10 00:00:00+00') - epoch(max(_loaded_at))) / 3600.0 > 2 * 24 THEN 'warn' ELSE 'pass' END
FROM station_rows
