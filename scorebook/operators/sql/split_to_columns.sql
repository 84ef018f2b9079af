WITH split AS (SELECT record_id, string_split(col2, ',') AS pieces FROM filter_contains)
SELECT record_id, 'csv' || place AS column_name, pieces[place + 1] AS value
FROM (SELECT *, unnest(range((SELECT max(len(pieces)) FROM split))) AS place FROM split)
