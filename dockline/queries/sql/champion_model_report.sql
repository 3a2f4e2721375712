SELECT model_name, late_lines + other_lines AS lines, roc_auc, f1,
    roc_auc IS NOT NULL AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name) = 1 AS is_champion
FROM {{roc_auc}}
JOIN {{confusion_matrix}} USING (model_name)
