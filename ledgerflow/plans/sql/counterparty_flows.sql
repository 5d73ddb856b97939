SELECT date_trunc('month', oper_date)::DATE AS month, debet_account_rk, credit_account_rk, COUNT(*) AS n_postings,
       CAST(SUM(COALESCE(CAST(debet_amount AS DECIMAL(18,2)), 0)) AS DECIMAL(23,8)) AS debet_total,
       CAST(SUM(COALESCE(CAST(credit_amount AS DECIMAL(18,2)), 0)) AS DECIMAL(23,8)) AS credit_total
FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
GROUP BY 1, 2, 3
