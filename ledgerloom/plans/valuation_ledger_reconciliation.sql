-- needs: ledger_legs, euro_exchange_rates
WITH mark AS (
  SELECT DISTINCT v.product_name, p.product_family, p.product_currency, v.date, v.value
  FROM asset_valuations v JOIN asset_products p ON p.product_name = v.product_name
  WHERE p.product_family IN ('Bank Account', 'Debt') AND v.product_name IN (SELECT account_name FROM accounts)
), stated AS (
  SELECT m.*, CASE WHEN m.product_currency = 'Pound' THEN m.value ELSE MULC(m.value, r.ratio_to_gbp) END AS valuation_pounds,
         CASE WHEN m.product_family = 'Debt' THEN -1 ELSE 1 END * coalesce(
           (SELECT sum(signed) FROM ledger_legs l WHERE l.account_name = m.product_name AND l.transaction_date < m.date), 0) AS ledger_balance_pounds
  FROM mark m LEFT JOIN euro_exchange_rates r ON r.date = m.date
)
SELECT *, valuation_pounds - ledger_balance_pounds AS difference FROM stated
