-- The rows of the place lists, typed and with their match keys.
listed AS (
  SELECT source_file, line_no, match_key(localidade) AS municipality_key, match_key(name) AS place_key,
         name AS place_name, zone_of(zona) AS zone, localidade AS municipality, endereco AS address,
         bairro AS neighborhood, coordinate_of(latitude) AS latitude, coordinate_of(longitude) AS longitude, qtd_aptos
  FROM raw_places)

-- The rows of the vote files, with their match keys.
delivered AS (
  SELECT source_file, line_no, match_key(nm_municipio) AS municipality_key, match_key(nm_local_votacao) AS place_key,
         ano_eleicao AS year, nr_turno AS round, nr_secao AS section, ds_cargo AS office,
         nr_votavel AS candidate_number, nm_votavel AS candidate, qt_votos AS votes, counted_at
  FROM raw_votes)

-- The first listing of each place, numbered.
numbered_places AS (
  SELECT row_number() OVER (ORDER BY source_file, line_no) AS place_id, *
  FROM (SELECT * FROM listed
        QUALIFY row_number() OVER (PARTITION BY municipality_key, place_key ORDER BY source_file, line_no) = 1))

-- Delivered votes that find a listed place.
linked AS (
  SELECT place_id, v.* FROM delivered v JOIN numbered_places USING (municipality_key, place_key))

-- The non-empty names in vote files that no list has.
unmatched AS (
  SELECT municipality_key, place_key, total(votes) AS votes
  FROM delivered ANTI JOIN listed USING (municipality_key, place_key)
  WHERE place_key <> ''
  GROUP BY ALL)

-- Each of them with every listed name of its municipality.
name_pairs AS (
  -- DuckDB counts bytes, so characters beyond ASCII first become lower-case letters, which no key has.
  SELECT municipality_key, u.place_key, p.place_key AS suggested_key,
         array_to_string(list_distinct(regexp_extract_all(u.place_key || p.place_key, '[^\x00-\x7f]')), '') AS wide,
         CAST(levenshtein(translate(u.place_key, wide, 'abcdefghijklmnopqrstuvwxyz'),
                          translate(p.place_key, wide, 'abcdefghijklmnopqrstuvwxyz')) AS INTEGER) AS distance
  FROM unmatched u JOIN numbered_places p USING (municipality_key)
  WHERE p.place_key <> '')

-- The nearest listed name within three edits.
closest AS (
  SELECT *, count(*) OVER (PARTITION BY municipality_key, place_key, distance) AS n_nearest
  FROM name_pairs
  WHERE distance <= 3
  QUALIFY row_number() OVER (PARTITION BY municipality_key, place_key ORDER BY distance, suggested_key) = 1)

-- Stored places with their match keys.
keyed_places AS (
  SELECT *, match_key(municipality) AS municipality_key, match_key(place_name) AS place_key FROM stored_places)

-- Delivered votes with the stored place that they find, or null.
arrivals AS (
  SELECT *
  FROM delivered
  LEFT JOIN (SELECT municipality_key, place_key, min(place_id) AS place_id FROM keyed_places GROUP BY ALL)
    USING (municipality_key, place_key))

-- Stored places whose coordinates can be measured with.
located AS (
  SELECT * FROM keyed_places
  WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude <> 0 AND longitude <> 0)

-- Section totals as stored, with their place.
entries AS (
  SELECT *
  FROM (SELECT place_id, section, year, office, candidate, CAST(sum(votes) AS BIGINT) AS votes
        FROM stored_votes GROUP BY ALL)
  JOIN keyed_places USING (place_id))

-- Stored votes with their place, all text trimmed.
detail AS (
  SELECT place_id, strip(place_name) AS place_name, strip(municipality) AS municipality, strip(zone) AS zone,
         strip(neighborhood) AS neighborhood, latitude, longitude, year, round, section, strip(office) AS office,
         candidate_number, strip(candidate) AS candidate, votes
  FROM stored_votes JOIN stored_places USING (place_id))

-- Saved states with a filter on.
active_selections AS (
  SELECT * FROM selections
  WHERE list_distinct([year, municipality, zone, neighborhood, office, section, candidate]) <> ['TODOS'])

-- The detail rows that each saved state selects.
selected AS (
  SELECT s.selection_id, d.*
  FROM detail d
  JOIN active_selections s
    ON s.year IN ('TODOS', CAST(d.year AS VARCHAR)) AND s.municipality IN ('TODOS', d.municipality)
   AND s.zone IN ('TODOS', d.zone) AND s.neighborhood IN ('TODOS', d.neighborhood)
   AND s.office IN ('TODOS', d.office) AND s.section IN ('TODOS', CAST(d.section AS VARCHAR))
   AND s.candidate IN ('TODOS', d.candidate))

-- Votes for a candidate or party in a known contest.
valid_votes AS (
  SELECT place_id, year, round, section, strip(office) AS office, candidate_number, strip(candidate) AS candidate,
         votes, CAST(left(CAST(candidate_number AS VARCHAR), 2) AS INTEGER) AS party
  FROM stored_votes
  WHERE votes > 0 AND year > 0 AND round IS NOT NULL AND office IS NOT NULL
    AND candidate_number >= 10 AND candidate_number NOT IN (95, 96))
