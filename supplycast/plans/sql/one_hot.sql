-- One indicator per product code.
WITH @ledger
SELECT org_unit, product, date,
       CAST(product = 0 AS INT) AS product_0, CAST(product = 1 AS INT) AS product_1,
       CAST(product = 2 AS INT) AS product_2, CAST(product = 3 AS INT) AS product_3,
       CAST(product = 4 AS INT) AS product_4, CAST(product = 5 AS INT) AS product_5,
       CAST(product = 6 AS INT) AS product_6, CAST(product = 7 AS INT) AS product_7
FROM clean_ledger
