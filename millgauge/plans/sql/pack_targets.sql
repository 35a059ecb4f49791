SELECT reading_id, upload_id, sensor_readings.machine_failure <> 0 AS machine_failure,
       '{' || nullif(concat_ws(',',
           if(count(twf) OVER own > 0, '"TWF":' || coalesce(twf::VARCHAR, 'null'), NULL),
           if(count(hdf) OVER own > 0, '"HDF":' || coalesce(hdf::VARCHAR, 'null'), NULL),
           if(count(pwf) OVER own > 0, '"PWF":' || coalesce(pwf::VARCHAR, 'null'), NULL),
           if(count(osf) OVER own > 0, '"OSF":' || coalesce(osf::VARCHAR, 'null'), NULL),
           if(count(rnf) OVER own > 0, '"RNF":' || coalesce(rnf::VARCHAR, 'null'), NULL)
       ), '') || '}' AS failure_modes
FROM sensor_readings
WINDOW own AS (PARTITION BY upload_id)
QUALIFY count(coalesce(sensor_readings.machine_failure, twf, hdf, pwf, osf, rnf)) OVER own > 0
