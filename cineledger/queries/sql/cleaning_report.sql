-- Rows in, out, dropped and repaired per stage.
SELECT stage_no, stage,
       count(src_pos) AS rows_in,
       count(src_pos) FILTER (dropped_at IS DISTINCT FROM stage_no) AS rows_out,
       count(src_pos) FILTER (dropped_at = stage_no) AS dropped,
       count(src_pos) FILTER (stage_no = 7 AND runtime NOT BETWEEN 1 AND 1000) AS repaired,
       reason
FROM {{cleaning_stages}}
LEFT JOIN {{screened_records}} ON coalesce(dropped_at, 9) >= stage_no
GROUP BY ALL
