SELECT record_id, game_id,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(pieces[2], '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') AS DOUBLE)) AS SMALLINT)
        AS inning,
    pieces[3] AS position, pieces[4] AS umpire_id
FROM (SELECT *, string_split(col2, ',') AS pieces FROM staged_records WHERE contains(col2, 'umpchange'))
