SELECT *, if(run_id <= 3, 1, 2) AS attempt FROM ({{run_totals}})
