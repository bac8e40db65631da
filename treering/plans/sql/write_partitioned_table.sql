SELECT * FROM stored_class_metrics
