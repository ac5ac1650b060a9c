WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS parts
  FROM documents
), words AS (
  SELECT doc_id, len(parts) AS n_words, generate_subscripts(parts, 1) AS place, unnest(parts) AS word
  FROM split
), shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order) AS shingle
  FROM words
  WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY lead(word) OVER in_order IS NOT NULL OR n_words = 1
), sizes AS MATERIALIZED (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS MATERIALIZED (
  SELECT one, other
  FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2
