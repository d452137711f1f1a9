"""DuckDB reference implementations, used by the tests, of the corpus queries that can be expressed in SQL."""

_WORDS = (
    "regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),"
    r" '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
item_windows AS (
    SELECT item_id, unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS phrase FROM items
), doc_windows AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_list
    FROM (SELECT *, unnest(range(start, start + size)) AS word_no FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, hits.n_hit NOTNULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(lower(whole), '[a-z0-9\x{80}-\x{10FFFF}]+') AS words
    FROM documents
), shingles AS (
    SELECT doc_id, unnest([words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM (SELECT doc_id, if(len(words) > 0, words, [whole]) AS words FROM docs)
), bags AS (
    SELECT doc_id, shingle, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM shingles GROUP BY doc_id, shingle
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM bags a JOIN bags b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 9 * sum(least(a.weight, b.weight)) >= 4 * (a.size + b.size)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, min(other) AS class_id, count(*) AS class_size FROM reached GROUP BY doc_id
"""
