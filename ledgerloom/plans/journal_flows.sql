-- needs: journal_legs
WITH f AS (
  SELECT *, bool_or(coalesce(account_type_name = 'Revenue', FALSE)) OVER (PARTITION BY transaction_id) AS rev_tx
  FROM journal_legs
)
SELECT o.transaction_date, o.transaction_description,
       o.account_name AS from_account_name, d.account_name AS to_account_name,
       o.account_type_name AS from_account_type_name, d.account_type_name AS to_account_type_name,
       o.amount
FROM f o JOIN f d ON o.transaction_id = d.transaction_id AND o.account_name <> d.account_name
WHERE (o.rev_tx AND o.account_type_name = 'Revenue') OR (NOT o.rev_tx AND o.entry_type_name = 'Credit')
