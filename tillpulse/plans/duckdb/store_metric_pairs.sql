SELECT DISTINCT d.store_id, lower(trim(r.metric)) AS metric FROM readings r JOIN devices d ON r.device_id = d.device_id
