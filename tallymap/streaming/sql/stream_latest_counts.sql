SELECT municipality_key, year, round, office_key, candidate_number, count(*) AS n_sections, total(votes) AS votes,
       total(superseded) AS superseded_rows
FROM (SELECT municipality_key, place_key, year, round, section, match_key(office) AS office_key, candidate_number,
             last(votes ORDER BY counted_at NULLS FIRST, source_file, line_no) AS votes, count(*) - 1 AS superseded
      FROM delivered GROUP BY ALL)
GROUP BY ALL
