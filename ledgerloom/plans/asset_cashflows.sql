-- needs: journal_legs, euro_exchange_rates
WITH x AS (
  SELECT l.account_name,
         CAST(date_trunc('month', l.transaction_date) + INTERVAL 1 MONTH AS DATE) AS m,
         upper(l.entry_type_name) = 'CREDIT' AND upper(l.account_type_name) <> 'REVENUE' AS outgoing,
         CASE WHEN ap.product_currency = 'Euro'
              THEN CAST(round(CAST(l.amount AS DECIMAL(38,2)) * r.ratio_to_gbp, 2) AS DECIMAL(18,2))
              ELSE l.amount END AS val
  FROM journal_legs l
  JOIN asset_products ap ON ap.product_name = l.account_name AND ap.product_family = 'Stock Market'
  LEFT JOIN euro_exchange_rates r ON r.date = l.transaction_date
)
SELECT account_name AS entity_name, m AS first_day_of_month,
       CAST(sum(CASE WHEN outgoing THEN 0 ELSE val END) AS DECIMAL(18,2)) AS inflow,
       CAST(sum(CASE WHEN outgoing THEN val ELSE 0 END) AS DECIMAL(18,2)) AS outflow
FROM x GROUP BY 1, 2
