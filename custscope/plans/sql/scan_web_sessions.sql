-- Every delivered row of web_sessions, as stored.
SELECT * FROM web_sessions
