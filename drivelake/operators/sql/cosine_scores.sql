WITH p AS (SELECT query_vec::DOUBLE[] AS q FROM search_log WHERE query_vec IS NOT NULL ORDER BY request_id LIMIT 1)
SELECT vehicle_id, chunk_id, chunk_file, CASE WHEN vector IS NULL OR list_sum(list_transform(vector::DOUBLE[], lambda x: x * x)) = 0
                 OR list_sum(list_transform(q, lambda x: x * x)) = 0 THEN NULL
            ELSE list_dot_product(vector::DOUBLE[], q) / (sqrt(list_sum(list_transform(vector::DOUBLE[], lambda x: x * x))) * sqrt(list_sum(list_transform(q, lambda x: x * x)))) END AS similarity FROM segment_index, p
