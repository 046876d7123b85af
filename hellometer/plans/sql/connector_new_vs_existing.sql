SELECT * FROM new_vs_existing_report
