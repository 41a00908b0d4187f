-- needs: unbalanced_transactions
SELECT * FROM unbalanced_transactions
