-- Percent populated of six columns per modality.
, c AS (SELECT modality, count(*) AS t, count(slice_thickness) AS a, count(kvp) AS b, count(ctdi_vol) AS c,
        count(repetition_time) AS d, count(body_part_examined) AS e, count(contrast_bolus_agent) AS f FROM series GROUP BY modality)
SELECT modality, column_name, t AS total_series, CAST((20000 * n + t) // (2 * t) AS DOUBLE) / 100 AS pct_populated FROM (
    SELECT modality, t, 'slice_thickness' AS column_name, a AS n FROM c UNION ALL
    SELECT modality, t, 'kvp', b FROM c UNION ALL SELECT modality, t, 'ctdi_vol', c FROM c UNION ALL
    SELECT modality, t, 'repetition_time', d FROM c UNION ALL SELECT modality, t, 'body_part_examined', e FROM c UNION ALL
    SELECT modality, t, 'contrast_bolus_agent', f FROM c)
