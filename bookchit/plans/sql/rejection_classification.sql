SELECT request_id,
    CASE WHEN error_message LIKE '%invalid :%' THEN 'policy'
        WHEN error_message LIKE '%tried to spend%' THEN 'overspend' ELSE 'other' END AS category,
    CASE category WHEN 'policy' THEN regexp_extract(error_message, '(?s)invalid :(.*)', 1)
        WHEN 'overspend' THEN regexp_extract(error_message, '(?s)tried to spend(.*)', 1) END AS detail,
    CASE category WHEN 'policy' THEN 'Please double check the amount & receiver'
        WHEN 'overspend' THEN 'Please double check the account balance' END AS advice
FROM requests WHERE error_message IS NOT NULL
