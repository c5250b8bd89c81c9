"""DuckDB reference queries for the pipelines in :mod:`tickframe.llm.plans`."""

NEAREST_EMBEDDINGS = """
WITH codes AS (
    SELECT vec_id,
           list_transform(embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false)) AS bits
    FROM embeddings WHERE len(embedding) > 0
),
distances AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           len(list_filter(list_zip(q.bits, c.bits), lambda b: b[1] <> b[2]))::INT AS distance
    FROM codes q JOIN codes c ON len(q.bits) = len(c.bits) WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank_no,
       vec_id, distance
FROM distances QUALIFY rank_no <= 10
"""
