-- After every visiting row, the distinct slots of its hour so far in
-- ts, file_name, line_no order.
SELECT file_name, line_no, window_end,
       count(DISTINCT slot) OVER (PARTITION BY window_end ORDER BY ts, file_name, line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv_so_far
FROM {{visitor_slots}} AS s
