SELECT source_file, line_no, place_id, year, round, section, office, candidate_number, candidate, votes
FROM linked
