-- Every delivered row of product_events, as stored.
SELECT * FROM product_events
