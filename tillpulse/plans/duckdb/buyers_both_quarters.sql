SELECT member_id FROM (SELECT DISTINCT member_id FROM (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' AND member_id IS NOT NULL) WHERE opened_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND opened_at < TIMESTAMPTZ '2025-04-01 00:00:00+00') INTERSECT SELECT member_id FROM (SELECT DISTINCT member_id FROM (SELECT * FROM (SELECT DISTINCT * FROM receipts) WHERE status <> 'VOID' AND member_id IS NOT NULL) WHERE opened_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND opened_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
