SELECT DISTINCT refund.account_number, refund.transaction_id AS refund_id,
       payment.transaction_id AS payment_id, refund.initiated_at AS refunded_at,
       payment.initiated_at AS paid_at, date_diff('second', paid_at, refunded_at) AS delay_seconds
FROM transaction_versions AS refund
JOIN transaction_versions AS payment
  ON payment.account_number = refund.account_number AND payment.transaction_id = refund.reference_id
WHERE refund.event_code = 'T1107' AND refund.reference_type = 'TXN'
  AND payment.event_code LIKE 'T00%' AND delay_seconds BETWEEN 0 AND 180 * 86400
