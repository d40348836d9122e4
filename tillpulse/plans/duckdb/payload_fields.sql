SELECT msg_id, enqueued_ts, TRY_CAST(json_extract(payload, '$.bat') AS INTEGER) AS bat,
       TRY_CAST(json_extract(payload, '$.rssi') AS INTEGER) AS rssi, json_extract_string(payload, '$.gw') AS gw,
       json_extract_string(payload, '$.diag.err') AS diag_err, CAST(length(json_extract_string(payload, '$.diag.trace')) AS INTEGER) AS trace_len,
       '{' || concat_ws(',',
          CASE WHEN json_extract(payload, '$.bat') IS NOT NULL THEN '"bat":' || CAST(TRY_CAST(json_extract(payload, '$.bat') AS INTEGER) AS VARCHAR) END,
          CASE WHEN json_extract(payload, '$.rssi') IS NOT NULL THEN '"rssi":' || CAST(TRY_CAST(json_extract(payload, '$.rssi') AS INTEGER) AS VARCHAR) END,
          CASE WHEN json_extract_string(payload, '$.gw') IS NOT NULL THEN '"gw":' || CAST(to_json(json_extract_string(payload, '$.gw')) AS VARCHAR) END) || '}' AS slim
FROM readings WHERE payload IS NOT NULL AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
