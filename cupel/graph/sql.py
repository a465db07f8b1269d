"""Independent DuckDB reference SQL for the exact graph queries, run against a snapshot's tables."""

from cupel.schema import AMOUNT, CATEGORY, RECEIVER, SENDER, TIME, TYPE

_TRANSFERS = f"""transfers AS (
    SELECT {SENDER} AS payer, {RECEIVER} AS payee, {TIME} AS sent_at, {AMOUNT} AS amount,
        {CATEGORY} = 'high_risk' AS risky
    FROM silver_transactions WHERE {TYPE} = 'transfer' AND {SENDER} <> {RECEIVER})"""

THREE_CYCLES = f"""
    WITH {_TRANSFERS}, links AS (SELECT payer, payee, sum(amount) AS amount FROM transfers GROUP BY ALL)
    SELECT a.payer AS address_a, b.payer AS address_b, c.payer AS address_c,
        least(a.amount, b.amount, c.amount) AS circled_amount
    FROM links a JOIN links b ON b.payer = a.payee JOIN links c ON c.payer = b.payee AND c.payee = a.payer
    WHERE a.payer < b.payer AND a.payer < c.payer"""

HIGH_RISK_GROUPS = f"""
    WITH RECURSIVE {_TRANSFERS},
    links AS (SELECT payer, payee FROM transfers WHERE risky UNION SELECT payee, payer FROM transfers WHERE risky),
    reached(address, origin) AS (
        SELECT payer, payer FROM links
        UNION SELECT payee, origin FROM reached JOIN links ON payer = address WHERE origin < payee
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT address, min(origin) AS group_id FROM reached GROUP BY address)"""

HOPS_FROM_SUSPECTS = f"""
    WITH RECURSIVE {_TRANSFERS},
    reached(address, hops, nearest_suspect) USING KEY (address) AS (
        SELECT {SENDER}, 0, {SENDER} FROM silver_transactions
        GROUP BY {SENDER} HAVING 2 * count(*) FILTER ({CATEGORY} = 'high_risk') > count(*)
        UNION ALL
        SELECT payee, min(hops) + 1, min(nearest_suspect) FROM reached JOIN transfers ON payer = address
        WHERE payee NOT IN (SELECT address FROM recurring.reached) GROUP BY payee
    )
    SELECT * FROM reached"""

EARLIEST_EXPOSURE = f"""
    WITH RECURSIVE {_TRANSFERS},
    trails(address, arrived_at) AS (
        SELECT payee, sent_at FROM transfers WHERE risky
        UNION SELECT payee, sent_at FROM trails JOIN transfers ON payer = address AND sent_at > arrived_at
    )
    SELECT address, min(arrived_at) AS first_exposed FROM trails GROUP BY address"""
