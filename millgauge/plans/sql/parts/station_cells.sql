-- One row per unit and station column, whose names sort in table order.
SELECT unit_id, final_offset, column_name, if(isnan(raw), NULL, raw) AS given, if(isfinite(raw), raw, NULL) AS x
FROM station_measurements UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS('^s\d_f\d$')))
