-- Every order with the state of its requested delivery date.
SELECT id, shop_id,
       CASE WHEN regexp_full_match(text, '[0-9]{8}') AND text >= '0001'
            THEN try_strptime(text, '%Y%m%d')::DATE
       END AS delivery_date,
       CASE WHEN metadata IS NULL THEN 'no_metadata'
            WHEN NOT json_valid(metadata) THEN 'invalid_json'
            WHEN text IS NULL THEN 'absent'
            WHEN delivery_date IS NOT NULL THEN 'dated'
            ELSE 'unreadable'
       END AS state
FROM (SELECT *, TRY_CAST(metadata AS JSON) ->> '$.delivery_date' AS text FROM order_order)
