SELECT source_file, vote_rows, votes, nullif(min(source_file) OVER (PARTITION BY content), source_file) AS copy_of
FROM (SELECT source_file, count(*) AS vote_rows, total(qt_votos) AS votes,
             list_sort(list(CAST(to_json((ano_eleicao, nr_turno, nr_secao, ds_cargo, nr_votavel, nm_votavel, qt_votos,
                                          nm_local_votacao, nm_municipio)) AS VARCHAR))) AS content
      FROM raw_votes GROUP BY source_file)
