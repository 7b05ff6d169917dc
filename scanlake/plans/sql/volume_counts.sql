-- Instances, distinct studies and distinct series per modality.
SELECT modality, count(*) AS instances, count(DISTINCT study_instance_uid) AS studies,
    count(DISTINCT (study_instance_uid, series_instance_uid)) AS series
FROM inst GROUP BY modality ORDER BY instances DESC, modality NULLS FIRST
