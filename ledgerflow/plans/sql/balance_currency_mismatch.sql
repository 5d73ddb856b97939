SELECT b.account_rk, b.currency_rk AS balance_currency_rk, a.currency_rk AS account_currency_rk
FROM bal b JOIN acc a ON a.account_rk = b.account_rk AND a.data_actual_date <= DATE '2018-01-01' AND DATE '2018-01-01' <= a.data_actual_end_date
WHERE b.on_date = DATE '2017-12-31' AND (b.currency_rk IS NULL OR b.currency_rk <> a.currency_rk)
