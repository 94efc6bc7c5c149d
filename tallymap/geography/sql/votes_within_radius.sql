WITH circles AS (
  SELECT a.place_id AS centre, b.place_id FROM located a JOIN located b ON metres_between(a, b) <= 1000)
SELECT centre AS place_id, year, round, office, count(DISTINCT c.place_id) AS n_places, total(votes) AS votes,
       first(party ORDER BY of_party DESC, party) AS leading_party, CAST(max(of_party) AS BIGINT) AS party_votes
FROM (SELECT *, sum(votes) OVER (PARTITION BY centre, year, round, office, party) AS of_party
      FROM circles JOIN valid_votes USING (place_id)) c
GROUP BY ALL
