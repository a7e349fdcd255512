-- The funnel, prices and verdict of each segment.
-- uses: segments
SELECT *, di_ratio >= 0.8 AS passed FROM segments
