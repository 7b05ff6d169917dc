-- CT stations with registered institution and time zone.
, s AS (SELECT DISTINCT station_name FROM series WHERE modality = 'CT' AND station_name IS NOT NULL)
SELECT s.station_name, CASE WHEN r.station_name IS NULL THEN 'unknown' ELSE r.institution_name END AS institution_name,
    CASE WHEN r.station_name IS NULL THEN 'unknown' ELSE r.time_zone END AS time_zone
FROM s LEFT JOIN station_registry r ON s.station_name = r.station_name
