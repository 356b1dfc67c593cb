-- Parsed behaviour rows whose code is P in either case.
SELECT * FROM {{ingest_user_behavior}} AS b WHERE lower(behavior) = 'p'
