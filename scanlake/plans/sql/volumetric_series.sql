-- Series in the volumetric analysis scope.
SELECT study_instance_uid, series_instance_uid, modality, series_type FROM vol
