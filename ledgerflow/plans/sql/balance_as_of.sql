SELECT account_rk, currency_code, char_type, balance_out, balance_out_rub FROM balance_mart WHERE on_date = DATE '2018-02-20'
