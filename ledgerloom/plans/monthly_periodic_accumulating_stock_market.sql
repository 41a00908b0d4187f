-- needs: gl_monthly_accumulating_snapshot, account_dimension
SELECT d.account_name, d.underlying_product_name, s.date, s.end_balance_amount_pounds, s.end_balance_amount_euros,
       d.is_physical, d.is_archived, d.account_type_name, d.father_account_name, d.father_account_type_name, d.father_account_is_physical, d.father_account_is_archived, d.account_family, d.account_category, d.investment_fund_type, d.account_currency, d.company_name, d.company_webpage, d.company_country, d.pension_plan, d.fixed_yield
FROM gl_monthly_accumulating_snapshot s JOIN account_dimension d ON d.account_id = s.account_id
WHERE d.account_family = 'Stock Market'
