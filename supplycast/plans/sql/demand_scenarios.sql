-- 500 hash-keyed normal demand draws per funded forecast row, floored at 0.
WITH @allocation
SELECT date, product, hf_pk, CAST(s AS INTEGER) AS scenario,
       greatest(0.0, mu + sigma * sqrt(-2 * ln((CAST(('0x' || substr(h, 1, 8)) AS BIGINT) + 0.5) / 4294967296.0))
                             * cos(2 * pi() * (CAST(('0x' || substr(h, 9, 8)) AS BIGINT) + 0.5) / 4294967296.0)) AS demand
FROM hashed
