SELECT place_id, municipality, place_name, unless_nan(latitude) AS latitude, unless_nan(longitude) AS longitude,
       neighborhood, zone, section, year, office, candidate, votes AS total_votes
FROM entries
