SELECT model_name, threshold, "precision", recall, f1, tp + fp AS predicted_late
FROM {{quality_by_cutoff}}
WHERE threshold BETWEEN 0.30 AND 0.70 AND threshold % 0.05 = 0
