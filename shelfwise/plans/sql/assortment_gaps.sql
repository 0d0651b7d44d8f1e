SELECT * FROM (
    SELECT inv_pk, inv_cpk, bool_or(inv_sto_fk = 12) AS in_ab, bool_or(inv_sto_fk = 9) AS in_vic,
           bool_or(inv_sto_fk = 6) AS in_ptc, bool_or(inv_sto_fk = 3) AS in_outlet,
           CAST(bool_or(inv_sto_fk = 12) AS INTEGER) + CAST(bool_or(inv_sto_fk = 9) AS INTEGER)
               + CAST(bool_or(inv_sto_fk = 6) AS INTEGER) AS n_reported
    FROM inventory_master GROUP BY ALL
) WHERE n_reported BETWEEN 1 AND 2
