SELECT src_file, src_line, MIN(oper_date) AS oper_date, COUNT(*) AS n_copies
FROM ft_posting_f GROUP BY 1, 2 HAVING COUNT(*) >= 2
