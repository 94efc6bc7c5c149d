WITH tiled AS (
  SELECT zoom, CAST(floor((longitude + 180) / 360 * pow(2, zoom)) AS INTEGER) AS tile_x,
         CAST(floor((1 - ln(tan(pi() / 4 + radians(latitude) / 2)) / pi()) / 2 * pow(2, zoom)) AS INTEGER) AS tile_y,
         year, round, office, place_id, party, votes
  FROM valid_votes JOIN (SELECT *, unnest([8, 12]) AS zoom FROM located) USING (place_id)
  WHERE abs(latitude) <= 85 AND longitude < 180)
SELECT zoom, tile_x, tile_y, year, round, office, count(DISTINCT place_id) AS n_places, total(votes) AS votes,
       first(party ORDER BY of_party DESC, party) AS leading_party, CAST(max(of_party) AS BIGINT) AS party_votes
FROM (SELECT *, sum(votes) OVER (PARTITION BY zoom, tile_x, tile_y, year, round, office, party) AS of_party FROM tiled)
GROUP BY ALL
