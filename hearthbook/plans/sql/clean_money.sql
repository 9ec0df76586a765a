-- Position lines with their three numbers read; null where a number is unknown.
WITH signed AS (
    SELECT *, [translate(regexp_replace(trim(cell, $white_space), '(?s)^\((.*)\)$', '-\1'), '$,', '')
               FOR cell IN [quantity, market_value, cost_basis]] AS bare
    FROM position_lines
), checked AS (
    SELECT *, [if(cell IN ('', '-'), '0', regexp_extract(trim(cell, $white_space), $plain_number))
               FOR cell IN bare] AS digits
    FROM signed
)
SELECT household_id, broker, exported_at, line_no, account_name, symbol, description,
       try_cast(digits[1] AS DECIMAL(24, 6)) AS quantity,
       try_cast(digits[2] AS DECIMAL(18, 2)) AS market_value,
       try_cast(digits[3] AS DECIMAL(18, 2)) AS cost_basis
FROM checked
