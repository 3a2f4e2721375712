SELECT * FROM {{quality_by_cutoff}} WHERE threshold % 0.02 = 0
