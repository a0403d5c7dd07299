WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, place, line,
           translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line FROM split)
), frequent AS (
    SELECT line_key, true AS dropped
    FROM lines WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), ''))
           AS kept_sha256
FROM lines LEFT JOIN frequent USING (line_key)
GROUP BY doc_id
