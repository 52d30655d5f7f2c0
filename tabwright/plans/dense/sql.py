"""Reference DuckDB SQL for dense k-NN classification, using brute-force pairwise distances."""

NEIGHBOUR_VOTES = """
    WITH usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
    nearest AS (
        SELECT q.vec_id, t.label AS vote, list_distance(q.vector, t.vector) AS distance
        FROM usable q JOIN usable t ON q.vec_id <> t.vec_id AND t.label IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY q.vec_id ORDER BY round(distance, 9), t.vec_id) <= 5),
    tallies AS (SELECT vec_id, vote, count(*) AS n, min(distance) AS d FROM nearest GROUP BY ALL)
    SELECT vec_id, label, first(vote ORDER BY n DESC, vote) AS predicted,
           coalesce(max(n), 0)::INT AS votes, min(d) AS nearest_distance
    FROM usable LEFT JOIN tallies USING (vec_id) GROUP BY ALL"""
