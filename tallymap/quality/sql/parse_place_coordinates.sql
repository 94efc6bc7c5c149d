SELECT source_file, line_no, latitude, longitude, latitude IS NOT NULL AND longitude IS NOT NULL AS has_point,
       coalesce(latitude <> 0 AND longitude <> 0, false) AS mappable
FROM listed
