WITH voters AS (
  SELECT municipality_key, place_key,
         last(CAST(floor(CASE WHEN n < 20 THEN n * 1000 ELSE n END) AS BIGINT) ORDER BY source_file, line_no)
           AS eligible
  FROM (SELECT *, TRY_CAST(qtd_aptos AS DECIMAL(12, 3)) AS n FROM listed
        WHERE regexp_full_match(qtd_aptos, '[0-9]{1,6}(\.[0-9]{1,3})?'))
  GROUP BY ALL),
offices AS (
  SELECT municipality_key, place_key, year, round, match_key(office) AS office_key, total(votes) AS votes
  FROM linked
  WHERE votes > 0 AND year IS NOT NULL AND round IS NOT NULL AND office IS NOT NULL
  GROUP BY ALL)
SELECT *, ballots / nullif(eligible, 0) AS turnout
FROM (SELECT municipality_key, place_key, year, round, min(votes) AS ballots FROM offices GROUP BY ALL)
LEFT JOIN voters USING (municipality_key, place_key)
