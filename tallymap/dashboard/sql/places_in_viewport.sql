SELECT selection_id, zoom, p.place_id, p.latitude, p.longitude, count(v.place_id) AS vote_rows, total(votes) AS votes
FROM (SELECT *, unnest([8, 12]) AS zoom FROM selections) s
JOIN located c ON c.place_id = s.place_id
JOIN located p ON p.latitude BETWEEN c.latitude - 360 / 2 ** zoom AND c.latitude + 360 / 2 ** zoom
              AND p.longitude BETWEEN c.longitude - 360 / 2 ** zoom AND c.longitude + 360 / 2 ** zoom
LEFT JOIN detail v
  ON v.place_id = p.place_id AND s.year IN ('TODOS', CAST(v.year AS VARCHAR)) AND s.office IN ('TODOS', v.office)
 AND s.section IN ('TODOS', CAST(v.section AS VARCHAR)) AND s.candidate IN ('TODOS', v.candidate)
GROUP BY ALL
