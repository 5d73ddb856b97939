SELECT on_date, account_rk, currency_rk, balance_out FROM bal
WHERE account_rk NOT IN (SELECT account_rk FROM md_account_d)
