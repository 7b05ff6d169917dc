-- Per reference level: matched volumetric CT series, those above it and their share.
, r AS (SELECT CASE WHEN (contains(u, 'CHEST') AND contains(u, 'ABDOMEN') AND contains(u, 'PELVIS')) OR regexp_matches(u, '(^|[^\p{L}])CAP([^\p{L}]|$)') THEN 'CHEST_ABDOMEN_PELVIS' WHEN (contains(u, 'ABDOMEN') AND contains(u, 'PELVIS')) OR u LIKE 'ABD%PEL%' THEN 'ABDOMEN_PELVIS' WHEN contains(u, 'CHEST') OR contains(u, 'THORAX') THEN 'CHEST' WHEN contains(u, 'ABDOMEN') OR starts_with(u, 'ABD') THEN 'ABDOMEN' WHEN contains(u, 'PELVIS') THEN 'PELVIS' WHEN contains(u, 'HEAD') OR contains(u, 'BRAIN') OR u = 'CRANIUM' THEN 'HEAD' WHEN contains(u, 'NECK') OR contains(u, 'CERVICAL') THEN 'NECK' WHEN contains(u, 'SPINE') OR contains(u, 'LUMBAR') OR contains(u, 'THORACIC') THEN 'SPINE' WHEN contains(u, 'KNEE') THEN 'KNEE' WHEN contains(u, 'SHOULDER') THEN 'SHOULDER' WHEN contains(u, 'LIVER') THEN 'LIVER' WHEN contains(u, 'HEART') OR contains(u, 'CARDIAC') THEN 'HEART' ELSE u END AS body_part_normalized, ctdi_vol FROM (SELECT upper(trim(body_part_examined)) AS u, ctdi_vol FROM vol
        WHERE modality = 'CT' AND ctdi_vol IS NOT NULL))
SELECT l.body_part, l.level_mgy, count(*) AS series_count, count(*) FILTER (WHERE r.ctdi_vol > l.level_mgy) AS above,
    CAST((20000 * count(*) FILTER (WHERE r.ctdi_vol > l.level_mgy) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS pct_above
FROM r JOIN dose_levels l ON r.body_part_normalized = l.body_part GROUP BY l.body_part, l.level_mgy
