SELECT regexp_extract(src_file, '([0-9]{4})\.csv$', 1) AS branch, oper_date, COUNT(*) AS n_postings,
       COUNT(*) FILTER (WHERE oper_date < strptime(regexp_extract(src_file, 'ft_posting_f_([0-9]{8})', 1), '%Y%m%d')::DATE) AS n_late,
       CAST(SUM(COALESCE(CAST(debet_amount AS DECIMAL(18,2)), 0)) AS DECIMAL(23,8)) AS debet_total
FROM ft_posting_f GROUP BY 1, 2
