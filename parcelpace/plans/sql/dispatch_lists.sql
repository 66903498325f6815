-- Every dispatch with its sector ids; an element that is no id is null.
SELECT *,
       dispatch_status IN ('SUBMITTED', 'CONFIRMED', 'UNDISPATCHED', 'REFUSED', 'PENDING')
           AS standing,
       [CASE WHEN regexp_full_match(element, '-?[0-9]+|"[0-9]+"')
             THEN TRY_CAST(trim(element, '"') AS BIGINT)
        END FOR element IN json_extract(TRY_CAST(sector_list AS JSON), '$[*]')] AS sector_ids
FROM dispatch_dispatch
