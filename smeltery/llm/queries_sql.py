"""Brute-force DuckDB SQL reference implementations of the queries with the same names."""

REPEATED_STRINGS = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (
    SELECT doc_id, unnest(range(1, octet_length(bytes) + 1)) AS place,
           unnest([bytes[i:i + 49] FOR i IN range(1, octet_length(bytes) + 1)]) AS string
    FROM texts
),
judged AS (
    SELECT *, octet_length(string) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats
    FROM places
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM marked
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(string[1:1]), '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""
