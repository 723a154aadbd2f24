WITH RECURSIVE lines AS (
    SELECT DISTINCT stud_id, addr FROM student_accounts WHERE stud_id IS NOT NULL
), reach(stud_id, other) AS (
    SELECT stud_id, stud_id FROM lines
    UNION
    SELECT r.stud_id, b.stud_id FROM reach r JOIN lines a ON a.stud_id = r.other JOIN lines b ON a.addr = b.addr
)
SELECT r.stud_id, min(other) AS cluster_id, count(DISTINCT other) AS students, count(DISTINCT addr) AS addresses
FROM reach r JOIN lines ON lines.stud_id = other GROUP BY 1
