"""Brute-force DuckDB reference implementations of the corpus queries that have exact results."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE
texts AS (
  SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents),
grams AS (
  SELECT DISTINCT doc_id, array_to_string(words[start : start + 4], ' ') AS gram
  FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM texts)
  WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM grams GROUP BY doc_id),
shared AS (
  SELECT one.doc_id, other.doc_id AS other_id, count(*) AS common
  FROM grams one JOIN grams other ON one.gram = other.gram AND one.doc_id <> other.doc_id
  GROUP BY ALL),
links AS (
  SELECT shared.doc_id, other_id, common / (one.size + other.size - common) AS jaccard
  FROM shared JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = other_id
  WHERE jaccard >= 0.8),
reached(doc_id, other_id) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id),
classes AS (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id)
SELECT doc_id, class_id, count(other_id) AS n_links, max(jaccard) AS max_jaccard
FROM classes LEFT JOIN links USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGE_REMOVAL = r"""
WITH
texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
  SELECT *, md5(string_agg(word, ' ') OVER ahead) AS run, count(*) OVER ahead AS size FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
repeats AS (
  SELECT *, size = 50 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM runs),
judged AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
  FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
