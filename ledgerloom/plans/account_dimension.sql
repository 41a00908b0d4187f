WITH b1 AS (
  SELECT a.account_id AS original_account_id, a.account_name, ap.underlying_product_name,
         a.is_physical, a.is_archived, aty.account_type_name,
         p.account_name AS father_account_name, pt.account_type_name AS father_account_type_name,
         p.is_physical AS father_account_is_physical, p.is_archived AS father_account_is_archived,
         ap.product_family AS account_family, ap.product_category AS account_category, ap.investment_fund_type,
         ap.product_currency AS account_currency, ap.company_name, ap.company_type, ap.company_webpage,
         ap.company_country, ap.pension_plan, ap.fixed_yield
  FROM accounts a
  JOIN account_types aty ON a.account_type_id = aty.account_type_id
  JOIN accounts p ON a.father_account_id = p.account_id
  JOIN account_types pt ON p.account_type_id = pt.account_type_id
  LEFT JOIN asset_products ap ON ap.product_name = a.account_name
  WHERE a.father_account_id IS NOT NULL
),
b2 AS (
  SELECT CAST(NULL AS BIGINT), ap.product_name, ap.underlying_product_name, TRUE, FALSE, ap.account_type_name,
         ap.father_account_name, ap.father_account_type_name, TRUE, FALSE,
         ap.product_family, ap.product_category, ap.investment_fund_type, ap.product_currency, ap.company_name,
         ap.company_type, ap.company_webpage, ap.company_country, ap.pension_plan, ap.fixed_yield
  FROM asset_products ap
  WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_name = ap.product_name)
),
u AS (SELECT * FROM b1 UNION ALL SELECT * FROM b2)
SELECT row_number() OVER (ORDER BY account_name, original_account_id NULLS LAST,
         underlying_product_name NULLS FIRST, is_physical NULLS FIRST, is_archived NULLS FIRST,
         account_type_name NULLS FIRST, father_account_name NULLS FIRST, father_account_type_name NULLS FIRST,
         father_account_is_physical NULLS FIRST, father_account_is_archived NULLS FIRST,
         account_family NULLS FIRST, account_category NULLS FIRST, investment_fund_type NULLS FIRST,
         account_currency NULLS FIRST, company_name NULLS FIRST, company_type NULLS FIRST,
         company_webpage NULLS FIRST, company_country NULLS FIRST, pension_plan NULLS FIRST,
         fixed_yield NULLS FIRST) AS account_id,
       original_account_id, account_name, underlying_product_name, is_physical, is_archived, account_type_name,
       father_account_name, father_account_type_name, father_account_is_physical, father_account_is_archived,
       account_family, account_category, investment_fund_type, account_currency, company_name, company_type,
       company_webpage, company_country, pension_plan, fixed_yield,
       RUN_TS AS created_date, 'SYSTEM' AS created_by
FROM u
