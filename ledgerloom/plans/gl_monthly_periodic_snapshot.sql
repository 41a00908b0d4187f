-- needs: monthly_movements, account_dimension, euro_exchange_rates
WITH ledger AS (
  SELECT 'Accounting App' AS ledger_book_name, m.date, d.account_id,
         CASE WHEN d.account_family = 'Stock Market' AND d.account_currency = 'Euro'
              THEN MULC(m.mv, r.ratio_to_gbp) ELSE m.mv END AS end_balance_amount_pounds,
         CASE WHEN d.account_family = 'Stock Market' AND d.account_currency = 'Euro'
              THEN m.mv ELSE DIVC(m.mv, r.ratio_to_gbp) END AS end_balance_amount_euros
  FROM monthly_movements m
  LEFT JOIN account_dimension d ON upper(d.account_name) = upper(m.account_name)
  LEFT JOIN euro_exchange_rates r ON r.date = m.date
),
assets AS (
  SELECT 'Asset Accounting' AS ledger_book_name, v.date, d.account_id,
         CASE WHEN ap.product_currency = 'Pound' THEN v.value ELSE MULC(v.value, r.ratio_to_gbp) END,
         CASE WHEN ap.product_currency = 'Euro' THEN v.value ELSE DIVC(v.value, r.ratio_to_gbp) END
  FROM asset_valuations v
  LEFT JOIN asset_products ap ON ap.product_name = v.product_name
  LEFT JOIN account_dimension d ON d.account_name = ap.product_name
  LEFT JOIN euro_exchange_rates r ON r.date = v.date
)
SELECT *, RUN_TS AS created_date, 'SYSTEM' AS created_by
FROM (SELECT * FROM ledger UNION ALL SELECT * FROM assets)
