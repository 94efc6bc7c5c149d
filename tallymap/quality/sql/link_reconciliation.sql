SELECT year, municipality_key, count(place_id) AS matched_rows, count(*) - count(place_id) AS unmatched_rows,
       total(matched) AS matched_votes, total(votes) - total(matched) AS unmatched_votes,
       (count(*) - count(place_id)) / count(*) AS unmatched_rate
FROM (SELECT v.*, place_id, CASE WHEN place_id IS NOT NULL THEN votes END AS matched
      FROM delivered v LEFT JOIN numbered_places USING (municipality_key, place_key))
GROUP BY ALL
