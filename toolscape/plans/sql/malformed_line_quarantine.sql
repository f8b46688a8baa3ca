WITH ${delivered}
SELECT line_id, file_name, reason, given_text AS line_text FROM judged WHERE reason IS NOT NULL
