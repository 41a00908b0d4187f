-- needs: gl_monthly_periodic_snapshot, account_dimension
SELECT CAST(date_trunc('month', s.date) AS DATE) AS month_start, strftime(s.date, '%m') AS month_number, strftime(s.date, '%B') AS month_name, strftime(s.date, '%b') AS short_month_name, CAST(isoyear(s.date) AS VARCHAR) AS year, CAST(isoyear(s.date) AS VARCHAR) || strftime(s.date, '%m') AS yyyymm,
       d.account_name, d.underlying_product_name, d.account_type_name, d.is_physical, d.is_archived, d.father_account_name, d.father_account_type_name, d.father_account_is_physical, d.father_account_is_archived,
       s.end_balance_amount_pounds, s.end_balance_amount_euros, d.account_family, d.account_category, d.investment_fund_type, d.account_currency, d.company_name, d.company_type, d.company_webpage, d.company_country, d.pension_plan, d.fixed_yield
FROM gl_monthly_periodic_snapshot s JOIN account_dimension d ON d.account_id = s.account_id
WHERE s.ledger_book_name = 'Asset Accounting'
