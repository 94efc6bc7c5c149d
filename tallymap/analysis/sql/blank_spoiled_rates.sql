SELECT municipality_key, year, round, office,
       total(votes) - total(blank) - total(spoiled) - total(unnumbered) AS valid_votes,
       total(blank) AS blank_votes, total(spoiled) AS spoiled_votes, total(unnumbered) AS unknown_votes,
       (total(blank) + total(spoiled)) / total(votes) AS invalid_rate
FROM (SELECT municipality_key, year, round, strip(office) AS office, votes,
             CASE WHEN candidate_number = 95 THEN votes END AS blank,
             CASE WHEN candidate_number = 96 THEN votes END AS spoiled,
             CASE WHEN coalesce(candidate_number, 0) < 10 THEN votes END AS unnumbered
      FROM stored_votes JOIN keyed_places USING (place_id)
      WHERE votes > 0 AND year > 0 AND round IS NOT NULL AND office IS NOT NULL)
GROUP BY ALL
