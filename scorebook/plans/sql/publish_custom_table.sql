SELECT record_id, game_id, pieces[2] AS person_id, pieces[3] AS role, pieces[4] AS umpire_id,
    if(len(pieces) > 4, array_to_string(pieces[5:], ','), NULL) AS reason
FROM (SELECT *, string_split(col2, ',') AS pieces FROM staged_records WHERE event_type = 'com' AND col2 LIKE 'ej,%')
