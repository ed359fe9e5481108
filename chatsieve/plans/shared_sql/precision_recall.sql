-- Precision and recall of the `judged` messages for each abuse type in service and each of the `thresholds`.
outcomes AS (
    SELECT label, threshold_pct::INT AS threshold_pct, coalesce(verdict = label, false) AS actual,
           coalesce(matched = label AND round(sim, 6) >= threshold_pct / 100, false) AS predicted
    FROM online_labels CROSS JOIN thresholds LEFT JOIN judged ON true
    WHERE NOT ends_with(label, '_NEG')
),
precision_recall AS (
    SELECT label, threshold_pct, count(*) FILTER (predicted AND actual) AS tp,
           count(*) FILTER (predicted AND NOT actual) AS fp, count(*) FILTER (actual AND NOT predicted) AS fn,
           tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
    FROM outcomes
    GROUP BY label, threshold_pct
)
