-- The traced credits as the report lists them.
-- uses: traced_credits
SELECT * EXCLUDE (place, credit_row) FROM traced_credits
