-- Every account movement with its numbers read and its kind recognized.
SELECT *,
       TRY_CAST(account_no AS DECIMAL(38,9)) AS account,
       TRY_CAST(txn_code AS DECIMAL(38,9)) AS code,
       -- The kinds of movement that show real use of an account.
       code IN (9, 46, 49, 67, 68, 69, 70, 74, 77, 78, 86, 87, 92, 127, 128, 129, 131, 142, 147, 153, 154, 156, 164,
                165, 168, 169, 170, 171, 172, 173, 174, 175, 178, 181, 183, 184, 186, 187, 192, 194, 195, 196, 197,
                198, 201, 205, 215, 216, 223, 224, 231, 233, 235, 236, 241, 245, 250, 264, 269, 289, 313, 347, 348,
                349, 357, 358, 375, 378, 383, 384, 406, 849, 858, 868, 869, 872, 873, 877, 878, 891, 895, 916, 917,
                918, 925, 930, 937, 943, 953, 954, 960, 969, 971) AS is_usage,
       -- The word fragments that mark a salary.
       regexp_matches(upper(description), 'EMUNERAC|ENSION|SUELDO|HONORARIO|LICENCIA|ANTICIPO|REVISIO') AS like_salary
FROM account_txns
