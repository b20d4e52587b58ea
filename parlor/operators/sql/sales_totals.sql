-- Visit count and active-visit money totals of visits dated in 2024.
WITH v AS (
  SELECT *, coalesce(status, '') NOT IN ('CANCELED', 'NO_SHOW') AS aa
  FROM appointments
  WHERE appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
)
SELECT count(*) AS total_appointments,
       CAST(coalesce(sum(service_total) FILTER (WHERE aa), 0) AS DECIMAL(18,2)) AS gross_sales,
       CAST(coalesce(sum(coalesce(discount, 0)) FILTER (WHERE aa), 0) AS DECIMAL(18,2)) AS discount_total,
       CAST(coalesce(sum(tax_total) FILTER (WHERE aa), 0) AS DECIMAL(18,2)) AS tax_total,
       CAST(coalesce(sum(tip_total) FILTER (WHERE aa), 0) AS DECIMAL(18,2)) AS tip_total,
       CAST(coalesce(sum(grand_total) FILTER (WHERE aa), 0) AS DECIMAL(18,2)) AS net_revenue
FROM v
