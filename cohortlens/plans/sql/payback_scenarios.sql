SELECT segment, scenario_id, payback_month FROM runs
