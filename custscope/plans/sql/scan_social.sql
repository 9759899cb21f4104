-- Every delivered row of social_engagement, as stored.
SELECT * FROM social_engagement
