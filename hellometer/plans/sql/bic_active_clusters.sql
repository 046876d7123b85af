SELECT * FROM cluster_report
