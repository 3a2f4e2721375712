SELECT model_name, threshold, "precision", recall, f1, total_cost
FROM {{quality_by_cutoff}}
WHERE threshold IN (0.30, 0.40, 0.50, 0.60, 0.70)
