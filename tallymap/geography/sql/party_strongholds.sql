WITH RECURSIVE leads AS (
  SELECT year, round, office, place_id, first(party ORDER BY votes DESC, party) AS party, max(votes) AS votes
  FROM (SELECT year, round, office, place_id, party, total(votes) AS votes
        FROM valid_votes SEMI JOIN located USING (place_id) GROUP BY ALL)
  GROUP BY ALL),
steps AS (
  SELECT a.place_id AS origin, b.place_id FROM located a JOIN located b ON metres_between(a, b) <= 1000),
reach AS (
  SELECT year, round, office, party, place_id, place_id AS reached FROM leads
  UNION
  SELECT r.year, r.round, r.office, r.party, r.place_id, l.place_id
  FROM reach r
  JOIN steps s ON s.origin = r.reached
  JOIN leads l ON (l.year, l.round, l.office, l.party, l.place_id) = (r.year, r.round, r.office, r.party, s.place_id))
SELECT * EXCLUDE (votes), count(*) OVER area AS n_places, CAST(sum(votes) OVER area AS BIGINT) AS party_votes
FROM leads
JOIN (SELECT year, round, office, place_id, min(reached) AS stronghold_id FROM reach GROUP BY ALL)
  USING (year, round, office, place_id)
WINDOW area AS (PARTITION BY year, round, office, stronghold_id)
