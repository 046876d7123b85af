SELECT * EXCLUDE (connector) FROM new_vs_existing_report WHERE connector = 'kafka'
