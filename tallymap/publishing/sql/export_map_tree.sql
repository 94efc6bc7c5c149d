SELECT place_name AS nome, finite(latitude) AS lat, finite(longitude) AS lng,
       CAST(count(DISTINCT [section]) OVER (PARTITION BY place_id) AS INTEGER) AS n_sections,
       CAST(section AS VARCHAR) AS numero_secao, year AS ano, office AS cargo, candidate AS candidato, votes AS qtd
FROM entries
