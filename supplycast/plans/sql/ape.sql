-- Absolute percentage error of each stored forecast with a non-zero actual.
WITH @scored
SELECT hf_pk, product, date, abs(p - y) / abs(y) AS ape FROM scored WHERE y != 0
