SELECT *
FROM (SELECT place_id, year, round, section, office, candidate_number, count(*) AS n_rows,
             year IS NULL OR round IS NULL OR section IS NULL OR office IS NULL OR candidate_number IS NULL AS has_null,
             count(DISTINCT votes) AS n_counts
      FROM stored_votes GROUP BY ALL)
WHERE has_null OR n_rows > 1
