SELECT place_id,
       CAST(row_number() OVER (PARTITION BY place_id ORDER BY distance_m, neighbor_id) AS INTEGER) AS position,
       neighbor_id, distance_m
FROM (SELECT a.place_id, b.place_id AS neighbor_id, metres_between(a, b) AS distance_m
      FROM located a JOIN located b ON a.place_id <> b.place_id)
WHERE distance_m <= 5000
QUALIFY position <= 3
