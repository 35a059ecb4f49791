SELECT file_key, kind, setting_id, saved_at, entries,
       [bound.measure FOR bound IN bounds] AS bound_measures,
       [bound.min_value FOR bound IN bounds] AS bound_mins,
       [bound.max_value FOR bound IN bounds] AS bound_maxs
FROM {{current_settings}}
