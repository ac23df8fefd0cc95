WITH RECURSIVE large AS (
    SELECT terminal_id, customer_phone, sum(transaction_amount) AS moved FROM fact
    WHERE terminal_id IS NOT NULL AND customer_phone IS NOT NULL AND transaction_amount >= 50000 AND unverified
    GROUP BY ALL
), hops AS (
    SELECT terminal_id AS here, min(terminal_id) OVER (PARTITION BY customer_phone) AS there FROM large
), reach (origin, terminal_id) AS (
    SELECT here, here FROM hops
    UNION
    SELECT origin, there FROM reach JOIN (FROM hops UNION SELECT there, here FROM hops) ON terminal_id = here
    WHERE origin < there
), members AS (
    SELECT terminal_id, min(origin) AS ring_id FROM reach GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT ring_id, count(DISTINCT terminal_id) AS ring_terminals, count(DISTINCT customer_phone) AS ring_phones,
        sum(moved) AS ring_amount
    FROM members JOIN large USING (terminal_id) GROUP BY ALL HAVING ring_terminals > 1
) USING (ring_id)
