-- The network's growth per year.
SELECT * EXCLUDE (n_pairs) FROM {{annual_pairs}}
