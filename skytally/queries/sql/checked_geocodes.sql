-- Each geocoding answer, with the reason why it is not usable, if it is not.
SELECT
    *,
    CASE
        WHEN status IS NULL THEN 'transport'
        WHEN status != 200 THEN 'http_status'
        WHEN NOT sound THEN 'bad_json'
        WHEN coalesce(json_array_length(doc, '$.results'), 0) = 0 THEN 'no_results'
    END AS reason
FROM (
    SELECT
        *,
        coalesce(json_type(doc) = 'OBJECT', false) AND NOT EXISTS (
            FROM json_tree(doc)
            WHERE type != 'NULL' AND NOT CASE
                WHEN fullkey SIMILAR TO '\$\.results' THEN type = 'ARRAY'
                WHEN fullkey SIMILAR TO '\$\.results\[\d+\]' THEN type = 'OBJECT'
                WHEN fullkey SIMILAR TO '\$\.results\[\d+\]\.(latitude|longitude)'
                    THEN type LIKE '%INT' OR type = 'DOUBLE'
                WHEN fullkey SIMILAR TO '\$\.results\[\d+\]\.(name|admin1|country_code)'
                    THEN type = 'VARCHAR'
                ELSE true
            END
        ) AS sound
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM geocode_responses)
)
