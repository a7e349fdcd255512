-- The held-out recommendations with their true labels.
-- uses: viewed_recommendations
-- omits: probability
SELECT rec_id, viewed FROM viewed_recommendations WHERE rec_timestamp >= TIMESTAMPTZ '2024-12-30 00:00:00+00'
