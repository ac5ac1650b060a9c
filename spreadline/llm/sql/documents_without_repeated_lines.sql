WITH lines AS (
  SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
  SELECT *, string_agg(line, chr(10)) OVER ahead AS content, count(*) OVER ahead = 3 AS is_whole
  FROM lines
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), repeats AS (
  SELECT *, is_whole AND regexp_matches(content, '[^\x20\x09-\x0D]')
    AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
  FROM windows
), judged AS (
  SELECT doc_id, place, line,
    bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_removed
  FROM repeats
)
SELECT doc_id,
  CASE WHEN count(line) > 0 THEN
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_removed), '')
  END AS text,
  count(line) AS n_lines, count(*) FILTER (is_removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
