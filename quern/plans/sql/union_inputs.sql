-- Link lines and rank-state lines together, tagged with their table.
SELECT 'link_lines' AS source, line_id, line FROM link_lines
UNION ALL
SELECT 'rank_state_lines' AS source, line_id, line FROM rank_state_lines
