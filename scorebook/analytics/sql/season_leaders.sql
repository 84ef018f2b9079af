SELECT season, category, player_id, total,
    CAST(rank() OVER (PARTITION BY season, category ORDER BY total DESC) AS INTEGER) AS place
FROM batting_lines UNPIVOT (total FOR category IN (hits, home_runs, walks, strikeouts, total_bases))
WHERE season IS NOT NULL AND player_id != 'unknown' AND total > 0
QUALIFY place <= 10
