-- Series whose modality, manufacturer or thickness varies across instances.
SELECT * FROM (SELECT study_instance_uid, series_instance_uid,
        count(DISTINCT modality) AS modality_distinct_count, count(DISTINCT manufacturer) AS manufacturer_distinct_count,
        count(DISTINCT slice_thickness) AS slice_thickness_distinct_count
    FROM inst GROUP BY 1, 2)
WHERE modality_distinct_count > 1 OR manufacturer_distinct_count > 1 OR slice_thickness_distinct_count > 1
