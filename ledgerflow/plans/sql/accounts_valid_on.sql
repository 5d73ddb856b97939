SELECT account_rk, data_actual_date, data_actual_end_date, account_number, char_type, currency_rk, currency_code
FROM acc WHERE data_actual_date <= DATE '2018-02-15' AND DATE '2018-02-15' <= data_actual_end_date
