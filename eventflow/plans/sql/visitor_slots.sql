-- Visiting rows with their hour and the slot of their user:
-- h = (h * 78 + code) mod 2^28 over the characters of the decimal id.
SELECT file_name, line_no, ts, user_id, behavior,
       make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
       list_reduce([0::BIGINT] || [ascii(c)::BIGINT FOR c IN string_split(CAST(user_id AS VARCHAR), '')],
                   lambda h, c: (h * 78 + c) % 268435456) AS slot
FROM {{filter_behavior}} AS v
