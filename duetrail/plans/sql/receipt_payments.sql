-- Each receipt's first customer and payment. arg_min skips null values.
-- uses: kept_receipts
SELECT receipt_no, arg_min(customer, src_row) AS customer, arg_min(payment, src_row) AS payment,
    count(*) AS n_rows
FROM kept_receipts
GROUP BY receipt_no
