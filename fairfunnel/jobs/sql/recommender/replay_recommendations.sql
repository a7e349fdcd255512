-- uses: contributions
WITH intercepts AS (
    SELECT model_version_id, coalesce(sum(weight) FILTER (feature_name IS NULL), 0)::DOUBLE AS intercept
    FROM model_weights SEMI JOIN model_versions USING (model_version_id)
    GROUP BY ALL
), rescored AS (
    SELECT *, intercept + coalesce(features, 0) + noise AS log_odds
    FROM (SELECT DISTINCT * FROM recommendation_log)
    LEFT JOIN (SELECT DISTINCT * FROM exploration_log) USING (rec_id)
    LEFT JOIN (SELECT rec_id, sum(contribution) AS features FROM contributions GROUP BY ALL) USING (rec_id)
    LEFT JOIN intercepts USING (model_version_id)
)
SELECT rec_id, model_version_id, score, rank, 1 / (1 + exp(-log_odds)) AS replayed_score,
    CASE
        WHEN intercept IS NULL THEN 'no_model'
        WHEN noise IS NULL THEN 'no_noise'
        WHEN score IS NULL THEN 'no_score'
        WHEN abs(replayed_score - score) <= 0.0001 THEN 'faithful'
        ELSE 'differs'
    END AS status,
    CASE WHEN bool_and(log_odds IS NOT NULL) OVER list
        THEN row_number() OVER (list ORDER BY round(log_odds, 9) DESC, rec_id)::INTEGER
    END AS replayed_rank,
    replayed_rank = rank AS rank_faithful
FROM rescored
WINDOW list AS (PARTITION BY user_id, lower(session_uuid), model_version_id, rec_timestamp)
