-- Matched links without a payment reference.
-- uses: attach_references
SELECT * FROM attach_references WHERE payment_ref IS NULL
