-- Typed login outcomes of every parsable shipped row.
SELECT received_at, host, user_id, ip, outcome, ts FROM {{parsed_logins}} AS p
