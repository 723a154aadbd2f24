SELECT shop, nullif(upper(regexp_replace(typed, '[^A-Za-z0-9]', '', 'g')), '') AS class_label, count(*) AS purchases,
    count(DISTINCT sender) AS buyers, sum(amount)::BIGINT AS amount, count(DISTINCT typed) AS spellings
FROM (SELECT *, CASE WHEN starts_with(note, 'Class Name: ') THEN note[13:] END AS typed FROM purchases)
GROUP BY 1, 2
