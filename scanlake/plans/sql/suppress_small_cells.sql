-- Series per station and modality, cells under 5 suppressed.
SELECT station_name, modality, CASE WHEN count(*) >= 5 THEN count(*) END AS series_count, count(*) < 5 AS suppressed
FROM series GROUP BY station_name, modality
