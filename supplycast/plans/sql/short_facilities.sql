-- Facilities whose actual demand exceeded their allocation.
WITH @allocation
SELECT hf_pk, count(*) AS n_short FROM allocation_rows
WHERE target IS NOT NULL AND allocation IS NOT NULL AND target > allocation GROUP BY hf_pk
