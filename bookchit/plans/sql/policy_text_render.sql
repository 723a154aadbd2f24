SELECT addr, 'stud' || addr || '.teal' AS file_name,
    CASE WHEN len(receivers) = 2 THEN
        'owner ' || addr || chr(10) || 'pay ' || receivers[1] || ' or ' || receivers[2] || chr(10)
        || 'cap ' || max_amount || chr(10) || 'fee 10000' || chr(10) || 'signed ' || addr || chr(10) END AS policy_text
FROM issued_vouchers
