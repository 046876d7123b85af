SELECT * FROM kafka_roles_report
