WITH RECURSIVE walk(account_id, cur, father, ids, names) AS (
  SELECT account_id, account_id, father_account_id, [account_id], [account_name] FROM accounts
  UNION ALL
  SELECT w.account_id, p.account_id, p.father_account_id, list_append(w.ids, p.account_id), list_append(w.names, p.account_name)
  FROM walk w JOIN accounts p ON p.account_id = w.father
  WHERE NOT list_contains(w.ids, p.account_id)
)
SELECT * FROM walk
