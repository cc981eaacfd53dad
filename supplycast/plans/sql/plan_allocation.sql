-- Least expected shortfall allocation per forecast row, by brute force over all draws:
-- 500 hash-keyed normal draws per row, ranks within the row, rank totals per problem.
WITH @allocation
SELECT date, product, hf_pk, allocation FROM allocation_rows
