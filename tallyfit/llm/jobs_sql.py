"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from tallyfit.llm.jobs import MIN_COSINE

PAGE_ARCHIVE_SQL = """
WITH payloads AS (
    SELECT page_id, payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substring(bits, place, 5))::INT + 1]
           FOR place IN range(1, 160, 5)
       ], '') AS payload_digest,
       IF(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""

EMBEDDING_NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE comparable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM comparable a
    JOIN comparable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE IF(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), NULL)
          >= {MIN_COSINE}::DOUBLE
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""
