SELECT season, outs_before, bases_before, count(*) AS plate_appearances,
    avg(runs_to_end) AS expected_runs, count(*) FILTER (runs_to_end > 0) / count(*) AS score_chance
FROM states_in_whole_half_innings
WHERE is_plate_appearance
GROUP BY ALL
