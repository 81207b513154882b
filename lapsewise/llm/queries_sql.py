"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_id,
           unnest([array_to_string(words[first:first + 4], ' ')
                   FOR first IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT row_id, doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (row_id) GROUP BY ALL
), common AS (
    SELECT one.row_id AS one, other.row_id AS other, count(*) AS n_common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM common JOIN sizes a ON a.row_id = one JOIN sizes b ON b.row_id = other
    WHERE 100 * n_common >= 75 * (a.n_shingles + b.n_shingles - n_common)
), reached AS (
    SELECT row_id, doc_id FROM sizes
    UNION
    SELECT other, doc_id FROM reached JOIN links ON one = row_id
)
SELECT sizes.doc_id, n_shingles, min(reached.doc_id) AS component_id
FROM sizes JOIN reached USING (row_id) GROUP BY row_id, sizes.doc_id, n_shingles
"""

SOURCE_DIVERGENCES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS MATERIALIZED (
    SELECT row_id, lang, source, unnest(terms) AS term FROM docs
), kept AS MATERIALIZED (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT row_id) >= 3
), sources AS MATERIALIZED (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(row_id) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
    UNION ALL
    SELECT lang, NULL, term, n FROM kept
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM counts
), weights AS MATERIALIZED (
    SELECT lang, one.source, other.source AS other, term,
           one.n > 0 AND one.p > other.p AS stands_out,
           (one.p - other.p) * (one.p - other.p) // other.p AS weight
    FROM shares one JOIN shares other USING (lang, term)
), listed AS (
    SELECT lang, source, 'pair' AS part, other AS item, coalesce(sum(weight), 0)::BIGINT AS value
    FROM sources JOIN (SELECT lang, source AS other FROM sources) USING (lang)
    LEFT JOIN weights USING (lang, source, other) WHERE source <> other GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, weight::BIGINT
    FROM weights WHERE other IS NULL AND stands_out
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM listed QUALIFY part = 'pair' OR rank <= 200
"""
