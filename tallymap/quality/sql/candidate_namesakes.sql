SELECT *, CAST(sum(votes) OVER same_name AS BIGINT) AS name_votes, count(*) OVER same_name AS n_numbers
FROM (SELECT municipality, year, office, candidate, candidate_number, total(votes) AS votes
      FROM detail
      WHERE municipality IS NOT NULL AND year IS NOT NULL AND office IS NOT NULL AND candidate_number IS NOT NULL
        AND candidate <> ''
      GROUP BY ALL)
WINDOW same_name AS (PARTITION BY municipality, year, office, candidate)
QUALIFY n_numbers > 1
