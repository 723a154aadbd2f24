WITH funded AS (
    SELECT receiver AS addr, min(round_time) AS funded_at, date_trunc('week', min(day))::DATE AS cohort_week
    FROM payments WHERE sender = 'MASTER' AND amount > 0 AND receiver IN (SELECT addr FROM issued_vouchers) GROUP BY 1
), waits AS (
    SELECT cohort_week, ((min(round_time) - funded_at) // 604800)::INTEGER AS weeks_waited
    FROM funded LEFT JOIN purchases ON sender = addr AND round_time >= funded_at GROUP BY addr, funded_at, cohort_week
)
SELECT cohort_week, weeks_waited, count(*) AS accounts,
    (sum(count(*)) OVER (PARTITION BY cohort_week))::BIGINT AS cohort_size,
    CASE WHEN weeks_waited IS NOT NULL
        THEN sum(count(*)) OVER (PARTITION BY cohort_week ORDER BY weeks_waited NULLS LAST) / cohort_size END AS used_share
FROM waits GROUP BY cohort_week, weeks_waited
