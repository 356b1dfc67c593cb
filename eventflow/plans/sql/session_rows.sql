-- Typed rows of visits with a session id, parsed like the behaviour log.
WITH behavior_log AS (SELECT * FROM session_log)
SELECT session_id, lower(behavior) AS code, item_id, ts FROM {{ingest_user_behavior}} AS r WHERE session_id <> ''
