-- Instances and those whose image type names LOCALIZER or SCOUT.
SELECT count(*) AS total_instances,
    count(*) FILTER (WHERE coalesce(list_has_any(image_type, ['LOCALIZER', 'SCOUT']), false)) AS localizer_instances
FROM inst
