SELECT r.msg_id, r.enqueued_ts, r.device_id, d.store_id, d.device_type, r.value FROM readings r JOIN devices d ON r.device_id = d.device_id
