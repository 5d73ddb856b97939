SELECT on_date, account_rk, currency_rk, balance_out, src_file, src_line, loaded_at FROM ft_balance_f
QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY loaded_at DESC, src_line DESC) = 1
