SELECT 'votos_' || regexp_replace(lower(municipality_key), '[^a-z0-9]+', '_', 'g') || '.json' AS file_name,
       min(municipality_key) AS municipality,
       count(DISTINCT (strip(e.municipality), coalesce(zone, ''), strip(place_name))) AS n_documents,
       count(*) AS n_entries, total(votes) AS votes
FROM entries e
WHERE municipality_key <> ''
GROUP BY ALL
