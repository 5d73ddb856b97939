SELECT on_date, account_rk, data_actual_date, account_number, char_type, currency_rk, currency_code FROM cal
