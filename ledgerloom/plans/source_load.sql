SELECT 'account_types' AS source, count(*) AS rows, CAST(coalesce(sum(CAST(account_type_id IS NULL AS BIGINT) + CAST(account_type_name IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account_types)) AS repeated_rows
FROM account_types
UNION ALL
SELECT 'entry_types' AS source, count(*) AS rows, CAST(coalesce(sum(CAST(entry_type_id IS NULL AS BIGINT) + CAST(entry_type_name IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM entry_types)) AS repeated_rows
FROM entry_types
UNION ALL
SELECT 'accounts' AS source, count(*) AS rows, CAST(coalesce(sum(CAST(account_id IS NULL AS BIGINT) + CAST(account_name IS NULL AS BIGINT) + CAST(account_type_id IS NULL AS BIGINT) + CAST(father_account_id IS NULL AS BIGINT) + CAST(is_physical IS NULL AS BIGINT) + CAST(is_archived IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS repeated_rows
FROM accounts
UNION ALL
SELECT 'transactions' AS source, count(*) AS rows, CAST(coalesce(sum(CAST(transaction_id IS NULL AS BIGINT) + CAST(transaction_date IS NULL AS BIGINT) + CAST(transaction_description IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS repeated_rows
FROM transactions
UNION ALL
SELECT 'ledger_entries' AS source, count(*) AS rows, CAST(coalesce(sum(CAST(transaction_id IS NULL AS BIGINT) + CAST(account_id IS NULL AS BIGINT) + CAST(entry_type_id IS NULL AS BIGINT) + CAST(amount IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_entries)) AS repeated_rows
FROM ledger_entries
UNION ALL
SELECT 'asset_products' AS source, count(*) AS rows, CAST(coalesce(sum(CAST(product_name IS NULL AS BIGINT) + CAST(underlying_product_name IS NULL AS BIGINT) + CAST(account_type_name IS NULL AS BIGINT) + CAST(father_account_name IS NULL AS BIGINT) + CAST(father_account_type_name IS NULL AS BIGINT) + CAST(product_family IS NULL AS BIGINT) + CAST(product_category IS NULL AS BIGINT) + CAST(investment_fund_type IS NULL AS BIGINT) + CAST(product_currency IS NULL AS BIGINT) + CAST(company_name IS NULL AS BIGINT) + CAST(company_type IS NULL AS BIGINT) + CAST(company_webpage IS NULL AS BIGINT) + CAST(company_country IS NULL AS BIGINT) + CAST(pension_plan IS NULL AS BIGINT) + CAST(fixed_yield IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM asset_products)) AS repeated_rows
FROM asset_products
UNION ALL
SELECT 'asset_valuations' AS source, count(*) AS rows, CAST(coalesce(sum(CAST(product_name IS NULL AS BIGINT) + CAST(date IS NULL AS BIGINT) + CAST(value IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM asset_valuations)) AS repeated_rows
FROM asset_valuations
UNION ALL
SELECT 'exchange_rates' AS source, count(*) AS rows, CAST(coalesce(sum(CAST(date IS NULL AS BIGINT) + CAST(base_currency IS NULL AS BIGINT) + CAST(quote_currency IS NULL AS BIGINT) + CAST(exchange_rate IS NULL AS BIGINT) + CAST(source IS NULL AS BIGINT) + CAST(creation_date IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exchange_rates)) AS repeated_rows
FROM exchange_rates
UNION ALL
SELECT 'mm_presentation_ranges' AS source, count(*) AS rows, CAST(coalesce(sum(CAST(min_val IS NULL AS BIGINT) + CAST(max_val IS NULL AS BIGINT) + CAST(value IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mm_presentation_ranges)) AS repeated_rows
FROM mm_presentation_ranges
