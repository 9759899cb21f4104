-- Every delivered row of transactions, as stored.
SELECT * FROM transactions
