WITH c AS (SELECT store_id, device_type, count(*) AS n FROM devices GROUP BY 1, 2),
m AS (SELECT store_id, map_from_entries(list(struct_pack(k := device_type, v := n))) AS device_counts FROM c GROUP BY 1)
SELECT s.store_id, struct_pack(city := s.city, district := s.district, country := s.country, timezone := s.timezone) AS location,
       coalesce(m.device_counts, MAP {}) AS device_counts, CAST(coalesce(cardinality(m.device_counts), 0) AS INTEGER) AS n_types
FROM stores s LEFT JOIN m ON s.store_id = m.store_id
