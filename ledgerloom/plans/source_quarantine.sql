WITH legs AS (
  SELECT CASE WHEN amount IS NULL THEN 'missing_amount'
              WHEN amount <= 0 THEN 'non_positive_amount'
              WHEN NOT EXISTS (SELECT 1 FROM entry_types e WHERE e.entry_type_id = le.entry_type_id) THEN 'missing_entry_type'
              WHEN NOT EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_id = le.transaction_id) THEN 'dangling_transaction'
              WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = le.account_id) THEN 'dangling_account'
              WHEN row_number() OVER (PARTITION BY transaction_id, account_id, entry_type_id, amount) > 1 THEN 'repeated'
         END AS reason
  FROM ledger_entries le
),
vals AS (
  SELECT CASE WHEN value IS NULL THEN 'missing_value'
              WHEN value < 0 THEN 'negative_value'
              WHEN NOT EXISTS (SELECT 1 FROM asset_products p WHERE p.product_name = v.product_name) THEN 'unknown_product'
              WHEN row_number() OVER (PARTITION BY product_name, date, value) > 1 THEN 'repeated'
         END AS reason
  FROM asset_valuations v
),
rates AS (
  SELECT CASE WHEN exchange_rate IS NULL THEN 'missing_rate'
              WHEN exchange_rate <= 0 THEN 'non_positive_rate'
              WHEN row_number() OVER (PARTITION BY date, base_currency, quote_currency, exchange_rate, source, creation_date) > 1
              THEN 'repeated'
         END AS reason
  FROM exchange_rates
),
accts AS (
  SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM account_types t WHERE t.account_type_id = a.account_type_id) THEN 'missing_type'
              WHEN a.father_account_id IS NOT NULL
                   AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = a.father_account_id) THEN 'dangling_parent'
         END AS reason
  FROM accounts a
)
SELECT 'ledger_entries' AS source, reason, count(*) AS rejected_rows FROM legs WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'asset_valuations', reason, count(*) FROM vals WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'exchange_rates', reason, count(*) FROM rates WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'accounts', reason, count(*) FROM accts WHERE reason IS NOT NULL GROUP BY reason
