scored AS (
    FROM class_predictions
    WHERE actual >= 0 AND actual < len(probabilities)
        AND len([p FOR p IN probabilities IF isfinite(p)]) = len(probabilities)
)
