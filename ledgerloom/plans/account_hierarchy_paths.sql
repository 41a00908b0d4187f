-- needs: account_walks
WITH ends AS (
  SELECT * FROM account_walks
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY len(ids) DESC) = 1
)
SELECT account_id,
       CASE WHEN father IS NULL THEN cur END AS root_account_id,
       CASE WHEN father IS NULL THEN CAST(len(ids) - 1 AS INTEGER) END AS depth,
       CASE WHEN father IS NULL THEN array_to_string(list_reverse(names), ' > ') END AS path,
       father IS NOT NULL AS broken
FROM ends
