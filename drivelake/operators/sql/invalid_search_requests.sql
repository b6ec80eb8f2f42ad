SELECT request_id,
       CASE WHEN top_k IS NOT NULL AND (top_k < 1 OR top_k > 50) THEN 'bad_top_k' ELSE 'no_vector' END AS reason
FROM search_log WHERE (top_k IS NOT NULL AND (top_k < 1 OR top_k > 50)) OR query_vec IS NULL
