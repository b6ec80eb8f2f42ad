WITH items AS (
    SELECT DISTINCT vehicle_id, chunk_id, vector FROM segment_index
    WHERE vector IS NOT NULL AND list_sum(list_transform(vector::DOUBLE[], lambda x: x * x)) > 0
)
SELECT DISTINCT a.vehicle_id AS a_vehicle_id, a.chunk_id AS a_chunk_id, b.vehicle_id AS b_vehicle_id, b.chunk_id AS b_chunk_id
FROM items a JOIN items b ON a.vector = b.vector
WHERE a.vehicle_id < b.vehicle_id OR (a.vehicle_id = b.vehicle_id AND a.chunk_id < b.chunk_id)
