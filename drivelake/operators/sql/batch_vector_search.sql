WITH r AS (
    SELECT request_id, query_vec, coalesce(top_k, 5) AS k FROM search_log
    WHERE query_vec IS NOT NULL AND coalesce(top_k, 5) BETWEEN 1 AND 50
), s AS (
    SELECT r.request_id, r.k, i.vehicle_id, i.chunk_id, i.chunk_file, i.text_repr, CASE WHEN i.vector IS NULL OR list_sum(list_transform(i.vector::DOUBLE[], lambda x: x * x)) = 0
                 OR list_sum(list_transform(r.query_vec::DOUBLE[], lambda x: x * x)) = 0 THEN NULL
            ELSE list_dot_product(i.vector::DOUBLE[], r.query_vec::DOUBLE[]) / (sqrt(list_sum(list_transform(i.vector::DOUBLE[], lambda x: x * x))) * sqrt(list_sum(list_transform(r.query_vec::DOUBLE[], lambda x: x * x)))) END AS similarity
    FROM r, segment_index i
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC NULLS LAST, vehicle_id, chunk_id, text_repr))::INTEGER AS rank,
       vehicle_id, chunk_id, chunk_file, similarity
FROM s QUALIFY rank <= k
