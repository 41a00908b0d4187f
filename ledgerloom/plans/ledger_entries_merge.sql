SELECT leg_id, transaction_id, account_id, entry_type_id, amount
FROM (
  SELECT *, lower(operation) = 'delete' AS deleted, row_number() OVER (
    PARTITION BY leg_id
    ORDER BY change_id DESC, lower(operation) = 'delete' DESC, transaction_id DESC NULLS LAST, account_id DESC NULLS LAST,
             entry_type_id DESC NULLS LAST, amount DESC NULLS LAST) AS place
  FROM ledger_changes WHERE lower(operation) IN ('insert', 'update', 'delete')
)
WHERE place = 1 AND NOT deleted
