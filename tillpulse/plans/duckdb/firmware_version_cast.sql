WITH p AS (SELECT device_id, firmware, string_split(regexp_replace(trim(firmware), '^[vV]', ''), '.') AS parts FROM devices)
SELECT device_id, firmware,
       CASE WHEN regexp_full_match(parts[1], '[0-9]+') THEN TRY_CAST(parts[1] AS INTEGER) END AS major,
       CASE WHEN regexp_full_match(parts[2], '[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS minor,
       CASE WHEN regexp_full_match(parts[3], '[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS patch
FROM p
