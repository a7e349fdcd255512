-- Disparate impact per model and week against the release threshold.
-- uses: model_weeks
SELECT *, metric_value >= 0.85 AS passed FROM model_weeks
