"""DuckDB queries for the corpus jobs that can be fully expressed in SQL."""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(q.steps, lambda x, i: x * c.steps[i])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

_TERMS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

LEXICAL_MATCHES = f"""
WITH docs AS (
    SELECT * FROM (SELECT row_number() OVER () AS line, doc_id, {_TERMS} AS terms FROM documents)
    WHERE len(terms) > 0 AND doc_id IS NOT NULL
), corpus AS (
    SELECT count(*) AS n_docs, sum(len(terms)) AS n_terms FROM docs
), postings AS (
    SELECT line, doc_id, length, term, count(*) AS tf
    FROM (SELECT line, doc_id, len(terms) AS length, unnest(terms) AS term FROM docs)
    GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, n_docs
), asked AS (
    SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark WHERE item_id IS NOT NULL
), scored AS (
    SELECT item_id, doc_id, sum(
        weight * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * n_docs // n_terms)))
    )::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term), corpus
    GROUP BY item_id, line, doc_id
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, {_TERMS} AS words FROM documents
), items AS (
    SELECT *, least(len(words), 10) AS length
    FROM (SELECT item_id, {_TERMS} AS words FROM benchmark)
), windows AS (
    SELECT item_id, length, unnest(list_transform(
        range(len(words) - length + 1), lambda i: array_to_string(words[i + 1:i + length], ' ')
    )) AS passage
    FROM items WHERE length > 0
), placed AS (
    SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs
), runs AS (
    SELECT line, start, list(word) OVER (
        PARTITION BY line ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM placed
), hits AS (
    SELECT line, item_id, unnest(range(start, start + length)) AS place
    FROM (
        SELECT line, start, length, array_to_string(ahead[1:length], ' ') AS passage
        FROM runs, (SELECT DISTINCT length FROM windows)
    ) JOIN windows USING (length, passage)
), found AS (
    SELECT line, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS listed
    FROM hits GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (line)
"""
