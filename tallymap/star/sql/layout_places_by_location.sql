SELECT CAST(floor(x / 0.125) AS INTEGER) AS cell_x, CAST(floor(y / 0.125) AS INTEGER) AS cell_y, count(*) AS n_places,
       min(y) AS south, max(y) AS north, min(x) AS west, max(x) AS east
FROM (SELECT abs(latitude) <= 90 AND abs(longitude) <= 180 AS in_range,
             CASE WHEN in_range THEN longitude END AS x, CASE WHEN in_range THEN latitude END AS y
      FROM stored_places)
GROUP BY ALL
