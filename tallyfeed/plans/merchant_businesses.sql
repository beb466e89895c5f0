-- Merchant numbers that ever carried the same name, directly or through others.
WITH RECURSIVE named AS (
    SELECT DISTINCT try_cast(merchant_code AS BIGINT) AS n, lower(trim(merchant_name, ' ')) AS name
    FROM merchant_snapshot
    WHERE regexp_full_match(merchant_code, '-?[0-9]+') AND try_cast(merchant_code AS BIGINT) IS NOT NULL
), links AS (
    SELECT DISTINCT a.n, b.n AS other FROM named a JOIN named b ON a.name = b.name AND a.name <> ''
), reached AS (
    SELECT DISTINCT n, n AS other FROM named
    UNION
    SELECT r.n, l.other FROM reached r JOIN links l ON l.n = r.other
)
SELECT n AS merchant_number, min(other) AS business_number, CAST(count(*) AS BIGINT) AS members
FROM reached
GROUP BY n
