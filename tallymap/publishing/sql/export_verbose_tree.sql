SELECT strip(place_name) AS nome, strip(municipality) AS municipio,
       coalesce(first_value(strip(neighborhood)) OVER document, '') AS bairro, coalesce(zone, '') AS zona,
       first_value(finite(latitude)) OVER document AS lat, first_value(finite(longitude)) OVER document AS lng,
       CAST(count(DISTINCT [section]) OVER document AS INTEGER) AS n_sections, CAST(section AS VARCHAR) AS secao,
       year AS ano, strip(office) AS cargo, strip(candidate) AS candidato, votes AS qtd
FROM entries
WINDOW document AS (PARTITION BY strip(municipality), coalesce(zone, ''), strip(place_name) ORDER BY place_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
