-- Lines reassigned on 2024-12-14 (UTC date of overridden_at).
SELECT count(*) AS reassigned_lines
FROM appointment_services
WHERE overridden_at >= TIMESTAMPTZ '2024-12-14 00:00:00+00'
  AND overridden_at < TIMESTAMPTZ '2024-12-15 00:00:00+00'
