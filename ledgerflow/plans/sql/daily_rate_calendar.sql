SELECT x.on_date, rt.currency_rk, rt.reduced_cource, rt.data_actual_date AS rate_date
FROM (SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2017-12-31', DATE '2018-04-01', INTERVAL 1 DAY) t(d)) x
JOIN rt ON rt.data_actual_date <= x.on_date AND (rt.data_actual_end_date IS NULL OR rt.data_actual_end_date >= x.on_date)
QUALIFY row_number() OVER (PARTITION BY x.on_date, rt.currency_rk ORDER BY rt.data_actual_date DESC) = 1
