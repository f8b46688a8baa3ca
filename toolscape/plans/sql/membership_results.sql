WITH ${raw}, ${rule_results}
SELECT * FROM rule_results WHERE expectation = 'in_set'
