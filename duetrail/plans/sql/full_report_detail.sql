-- All credits as the report lists them.
-- uses: all_credits
SELECT * EXCLUDE (place) FROM all_credits
