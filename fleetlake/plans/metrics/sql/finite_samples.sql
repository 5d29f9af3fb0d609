SELECT DISTINCT * FROM metric_samples WHERE isfinite(sample_value)
