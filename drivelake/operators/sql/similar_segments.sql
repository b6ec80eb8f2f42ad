WITH items AS (
    SELECT vehicle_id, chunk_id, arg_min(vector, text_repr) AS vector FROM segment_index
    WHERE vector IS NOT NULL AND list_sum(list_transform(vector::DOUBLE[], lambda x: x * x)) > 0
    GROUP BY vehicle_id, chunk_id
), s AS (
    SELECT a.vehicle_id, a.chunk_id, b.vehicle_id AS nb_vehicle_id, b.chunk_id AS nb_chunk_id,
           list_dot_product(a.vector::DOUBLE[], b.vector::DOUBLE[]) /
           (sqrt(list_sum(list_transform(a.vector::DOUBLE[], lambda x: x * x))) * sqrt(list_sum(list_transform(b.vector::DOUBLE[], lambda x: x * x)))) AS similarity
    FROM items a, items b WHERE NOT (a.vehicle_id = b.vehicle_id AND a.chunk_id = b.chunk_id)
)
SELECT vehicle_id, chunk_id,
       (row_number() OVER (PARTITION BY vehicle_id, chunk_id ORDER BY similarity DESC NULLS LAST, nb_vehicle_id, nb_chunk_id))::INTEGER AS rank,
       nb_vehicle_id, nb_chunk_id, similarity
FROM s QUALIFY rank <= 5
