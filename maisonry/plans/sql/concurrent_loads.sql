-- The price table after loading every year of every commune whose code begins with a covered department.
WITH chosen AS (
    SELECT * FROM $register_lines SEMI JOIN $covered_departments covered (code) ON starts_with(code_insee, code)
)
SELECT * FROM $merged_line_prices
