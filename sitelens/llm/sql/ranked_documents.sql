-- the ten best documents for each benchmark item, by scoring every document
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), sizes AS (
  SELECT doc_id, count(*)::BIGINT AS n FROM terms GROUP BY doc_id
), totals AS (
  SELECT count(*)::BIGINT AS big_n, sum(n)::BIGINT AS big_l FROM sizes
), counts AS (
  SELECT doc_id, term, count(*)::BIGINT AS tf FROM terms GROUP BY doc_id, term
), weights AS (
  SELECT term, floor(1000 * ln((2 * big_n + 2)::DOUBLE / (2 * count(*) + 1)::DOUBLE))::BIGINT AS w
  FROM counts, totals GROUP BY term, big_n
), asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scores AS (
  SELECT a.item_id, c.doc_id,
         sum(w.w * ((1000000000 * c.tf) // (1000 * c.tf + 8 * (25 + (75 * s.n * t.big_n) // t.big_l))))::BIGINT AS score
  FROM asked a JOIN counts c USING (term) JOIN weights w USING (term) JOIN sizes s ON s.doc_id = c.doc_id, totals t
  GROUP BY a.item_id, c.doc_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank FROM scores WHERE score > 0
)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 10
