WITH boxes AS (
  SELECT municipality_key, place_key, year, round, section,
         time_bucket(INTERVAL 10 MINUTE, min(counted_at)) AS window_start
  FROM delivered
  WHERE counted_at IS NOT NULL AND year IS NOT NULL AND round IS NOT NULL AND section IS NOT NULL
  GROUP BY ALL)
SELECT *,
       CAST(sum(n_boxes) OVER (PARTITION BY municipality_key, year, round ORDER BY window_start) AS BIGINT)
         AS boxes_so_far
FROM (SELECT municipality_key, year, round, window_start, count(*) AS n_boxes FROM boxes GROUP BY ALL)
