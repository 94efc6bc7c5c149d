SELECT year, round, office, candidate_number, candidate, total(here) AS votes, count(*) AS n_places,
       first(place_id ORDER BY here DESC, place_id) AS top_place_id, sum(pow(here / overall, 2)) AS concentration,
       count(*) FILTER (2 * (so_far - here) < overall) AS places_for_half
FROM (SELECT *, sum(here) OVER same AS overall, sum(here) OVER (same ORDER BY here DESC, place_id) AS so_far
      FROM (SELECT year, round, office, candidate_number, candidate, place_id, total(votes) AS here
            FROM valid_votes GROUP BY ALL)
      WINDOW same AS (PARTITION BY year, round, office, candidate_number, candidate))
GROUP BY ALL
