-- Usable responses with their current time and first two hourly times; unreadable ones are null.
SELECT
    *,
    list_transform(
        json_extract_string(doc, ['$.current.time', '$.hourly.time[0]', '$.hourly.time[1]']),
        lambda text: if(
            strftime(try_strptime(text, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = text,
            try_strptime(text, '%Y-%m-%dT%H:%M'),
            NULL
        )
    ) AS times
FROM {{checked_responses}}
WHERE reason IS NULL
