-- Volumetric CT series by thin-slice label and raw manufacturer.
, t AS (SELECT manufacturer, slice_thickness AS x,
    CASE WHEN coalesce(contains(upper(manufacturer), 'PHILIPS'), false) AND x <= 2.0 THEN 'Philips thin'
         WHEN NOT coalesce(contains(upper(manufacturer), 'PHILIPS'), false) AND x <= 1.25 THEN 'Other thin'
         ELSE 'Standard' END AS label
    FROM series WHERE series_type = 'volumetric' AND modality = 'CT')
SELECT label, manufacturer, count(*) AS series_count, round(avg(x), 2) AS avg_mm FROM t GROUP BY label, manufacturer
