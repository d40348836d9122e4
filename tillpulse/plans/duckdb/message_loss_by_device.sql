SELECT device_id, count(DISTINCT seq) AS received, max(seq) - min(seq) + 1 AS expected,
       max(seq) - min(seq) + 1 - count(DISTINCT seq) AS lost,
       100.0 * (max(seq) - min(seq) + 1 - count(DISTINCT seq)) / (max(seq) - min(seq) + 1) AS loss_pct
FROM readings GROUP BY 1
