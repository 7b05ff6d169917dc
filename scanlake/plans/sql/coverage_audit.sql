-- How often slice thickness is populated per modality.
SELECT modality, count(*) AS total_series, count(slice_thickness) AS with_value,
    count(*) - count(slice_thickness) AS null_count,
    CAST((20000 * (count(*) - count(slice_thickness)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS null_pct,
    CAST((20000 * count(slice_thickness) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS pct_populated
FROM series GROUP BY modality
