SELECT kind, spelling, match_key(spelling) AS match_key, count(*) FILTER (is_listed) AS place_rows,
       count(*) FILTER (NOT is_listed) AS vote_rows
FROM (SELECT 'place' AS kind, name AS spelling, true AS is_listed FROM raw_places
      UNION ALL SELECT 'municipality', localidade, true FROM raw_places
      UNION ALL SELECT 'place', nm_local_votacao, false FROM raw_votes
      UNION ALL SELECT 'municipality', nm_municipio, false FROM raw_votes)
GROUP BY kind, spelling
