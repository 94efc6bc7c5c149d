SELECT year, office, candidate, count(DISTINCT spelling) AS n_spellings,
       count(*) FILTER (candidate <> spelling) AS repaired_rows, total(qt_votos) AS votes
FROM (SELECT ano_eleicao AS year, strip(ds_cargo) AS office, strip(nm_votavel) AS spelling,
             translate(spelling, 'ĂăŐőĘęŃńŔŕşŞ', 'ÃãÕõÊêÑñÀàºª') AS candidate, qt_votos
      FROM raw_votes)
GROUP BY ALL
