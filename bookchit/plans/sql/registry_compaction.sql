SELECT stud_id, row_number() OVER (ORDER BY min(line_no)) AS student_no, last(addr ORDER BY line_no) AS addr,
    count(*) AS n_lines, count(DISTINCT student_accounts.addr) AS n_addresses
FROM student_accounts WHERE stud_id IS NOT NULL GROUP BY stud_id
