-- Volumetric CT series with slice thickness at most 1 mm.
SELECT study_instance_uid, series_instance_uid, modality, manufacturer, slice_thickness AS value
FROM vol WHERE modality = 'CT' AND slice_thickness <= 1.0
