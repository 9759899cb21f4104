-- Every delivered row of support_interactions, as stored.
SELECT * FROM support_interactions
