-- Both copies of the profiles, blank for the users who asked to be erased.
SELECT copy_no, user_id, readable,
    if(readable, email, NULL) AS email, if(readable, full_name, NULL) AS full_name, if(readable, phone, NULL) AS phone
FROM (
    SELECT *, unnest([1, 2]) AS copy_no,
        user_id NOT IN (SELECT user_id FROM account_changes WHERE change_type = 'erase_request') AS readable
    FROM account_changes WHERE change_type IN ('signup', 'update')
)
WHERE copy_no = 2 OR received_at < TIMESTAMPTZ '2024-12-30 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY copy_no, user_id ORDER BY changed_at DESC, change_id DESC) = 1
