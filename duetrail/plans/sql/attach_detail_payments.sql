-- Links without a reference, with the details of their invoice.
-- uses: detail_payments
SELECT * EXCLUDE (place) FROM detail_payments
