-- needs: asset_values, journal_legs, euro_exchange_rates
WITH known AS (
  SELECT entity_name, first_day_of_month AS m, sum(value) AS total, count(value) AS times,
         CAST(sign(sum(value)) * ((abs(CAST(sum(value) * 100 AS HUGEINT)) * 2 + count(value)) // (2 * count(value))) * 0.01 AS DECIMAL(18,2)) AS v
  FROM asset_values WHERE value IS NOT NULL GROUP BY 1, 2
), paid AS (
  SELECT l.account_name AS entity_name, CAST(date_trunc('month', l.transaction_date) + INTERVAL 1 MONTH AS DATE) AS m,
         sum(CASE WHEN upper(l.entry_type_name) = 'CREDIT' AND upper(l.account_type_name) <> 'REVENUE' THEN -1 ELSE 1 END
             * CASE WHEN p.product_currency = 'Euro' THEN CAST(round(CAST(l.amount AS DECIMAL(38,2)) * r.ratio_to_gbp, 2) AS DECIMAL(18,2)) ELSE l.amount END) AS p
  FROM journal_legs l JOIN (SELECT DISTINCT * FROM asset_products) p ON p.product_name = l.account_name AND p.product_family = 'Stock Market'
  LEFT JOIN euro_exchange_rates r ON r.date = l.transaction_date
  GROUP BY 1, 2
), gaps AS (
  SELECT *, lead(m) OVER w AS next_m, lead(v) OVER w AS next_v FROM known WINDOW w AS (PARTITION BY entity_name ORDER BY m)
), missing AS (
  SELECT entity_name, v, next_v, m, next_m, datediff('month', m, next_m) AS n, unnest(range(1, datediff('month', m, next_m))) AS k
  FROM gaps WHERE next_m IS NOT NULL
), sums AS (
  SELECT g.entity_name, g.v, g.next_v, g.m, g.n, g.k, CAST(g.m + to_months(CAST(g.k AS INTEGER)) AS DATE) AS month,
         coalesce(sum(p.p) FILTER (WHERE p.m <= g.m + to_months(CAST(g.k AS INTEGER))), 0) AS so_far, coalesce(sum(p.p), 0) AS paid
  FROM missing g LEFT JOIN paid p ON p.entity_name = g.entity_name AND p.m > g.m AND p.m <= g.next_m
  GROUP BY ALL
), cents AS (  -- in n-ths of a cent, so that rounding is exact
  SELECT *, CAST((v + so_far) * 100 AS HUGEINT) * n + CAST((next_v - v - paid) * 100 AS HUGEINT) * k AS x FROM sums
)
SELECT entity_name, m AS first_day_of_month, v AS value, false AS estimated FROM known
UNION ALL
SELECT entity_name, month, CAST(CASE WHEN x <= 0 THEN 0 ELSE (2 * x + n) // (2 * n) END * 0.01 AS DECIMAL(18,2)), true FROM cents
