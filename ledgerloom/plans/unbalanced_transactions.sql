WITH l AS (
  SELECT le.transaction_id, le.amount,
         CASE WHEN le.amount IS NOT NULL AND upper(et.entry_type_name) = 'DEBIT' THEN 'D'
              WHEN le.amount IS NOT NULL AND upper(et.entry_type_name) = 'CREDIT' THEN 'C' END AS kind
  FROM ledger_entries le LEFT JOIN entry_types et ON et.entry_type_id = le.entry_type_id
),
g AS (
  SELECT transaction_id, count(*) AS legs,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'D'), 0) AS DECIMAL(18,2)) AS debit_total,
         CAST(coalesce(sum(amount) FILTER (WHERE kind = 'C'), 0) AS DECIMAL(18,2)) AS credit_total,
         count(*) FILTER (WHERE kind IS NULL) AS unclassified_legs
  FROM l GROUP BY transaction_id
)
SELECT g.transaction_id, t.transaction_date, g.legs, g.debit_total, g.credit_total,
       CAST(g.debit_total - g.credit_total AS DECIMAL(18,2)) AS difference, g.unclassified_legs
FROM g LEFT JOIN transactions t ON t.transaction_id = g.transaction_id
WHERE g.debit_total <> g.credit_total OR g.unclassified_legs > 0
