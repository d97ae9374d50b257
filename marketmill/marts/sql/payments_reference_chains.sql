WITH RECURSIVE links AS (
    SELECT account_number, transaction_id, if(reference_type = 'TXN', reference_id, NULL) AS parent
    FROM transactions
), reached AS (
    SELECT account_number, transaction_id, transaction_id AS root_id, 0::bigint AS depth,
           if(parent IS NULL, 'rooted', 'dangling') AS state
    FROM links ANTI JOIN (SELECT account_number, transaction_id AS parent FROM links)
        USING (account_number, parent)
    UNION ALL
    SELECT links.account_number, links.transaction_id, root_id, depth + 1, state
    FROM reached
    JOIN links ON links.account_number = reached.account_number AND parent = reached.transaction_id
)
SELECT account_number, transaction_id, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY account_number, root_id), 0) AS chain_size,
       coalesce(state, 'cyclic') AS state
FROM links LEFT JOIN reached USING (account_number, transaction_id)
