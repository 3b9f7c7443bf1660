WITH bought AS (
  SELECT date, currency, price_usd, price_original FROM (SELECT DISTINCT * FROM game_events WHERE mp_event_name = 'purchase_successful')
  WHERE currency IS NOT NULL AND price_original IS DISTINCT FROM 0.01 AND price_usd > 0 AND price_original > 0
),
rates AS (SELECT currency, date, sum(price_usd) / sum(price_original) AS rate FROM bought GROUP BY ALL),
sales AS (
  SELECT s.order_number, s.order_charged_date AS date, s.currency_of_sale AS currency, s.financial_status = 'Charged' AS charge,
    s.charged_amount * CASE WHEN s.currency_of_sale = 'USD' THEN 1.0 ELSE coalesce(
      (SELECT max_by(rate, r.date) FROM rates r WHERE r.currency = s.currency_of_sale AND r.date <= s.order_charged_date),
      (SELECT min_by(rate, r.date) FROM rates r WHERE r.currency = s.currency_of_sale AND r.date > s.order_charged_date)) END AS usd
  FROM (SELECT DISTINCT * FROM store_orders) s WHERE s.financial_status IN ('Charged', 'Refund', 'Chargeback')
),
prices AS (SELECT google_order_number AS order_number, max(price_usd) AS client FROM game_events WHERE mp_event_name = 'purchase_successful' AND google_order_number IS NOT NULL GROUP BY 1)
SELECT date, currency, count(*) FILTER (charge) AS charges, count(*) FILTER (NOT charge) AS refunds, count(*) FILTER (usd IS NULL) AS unconverted,
  coalesce(sum(usd) FILTER (charge), 0) AS charged_usd, coalesce(sum(usd) FILTER (NOT charge), 0) AS refunded_usd,
  count(*) FILTER (charge AND usd IS NOT NULL AND client IS NOT NULL) AS matched,
  coalesce(sum(usd) FILTER (charge AND client IS NOT NULL), 0) AS matched_usd,
  coalesce(sum(client) FILTER (charge AND usd IS NOT NULL), 0) AS client_usd,
  coalesce(sum(usd) FILTER (charge AND client IS NOT NULL), 0) - coalesce(sum(client) FILTER (charge AND usd IS NOT NULL), 0) AS difference_usd
FROM sales LEFT JOIN prices USING (order_number) GROUP BY date, currency
