SELECT place_id, place_name, zone, municipality, address, neighborhood, latitude, longitude
FROM numbered_places
