-- The winning entry of each symbol in the allocation map, title-cased.
SELECT trim(symbol, $white_space) AS symbol, line_no,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(trim(allocation, $white_space), '\pL+|\PL+')], '') AS label
FROM allocation_map m
QUALIFY line_no = max(line_no) OVER (PARTITION BY trim(m.symbol, $white_space))
