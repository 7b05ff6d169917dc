-- Series type of every series from the rule table.
SELECT study_instance_uid, series_instance_uid, series_type FROM series
