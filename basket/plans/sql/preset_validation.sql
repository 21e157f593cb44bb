-- Normalised presets with the first problem that applies (NULL when the preset is usable).
WITH n AS (
  SELECT preset_id, lower(trim(analysis)) AS analysis, start_date, end_date, as_of,
         CASE WHEN lower(trim(analysis)) = 'abc_xyz' THEN lower(trim(scale)) END AS scale
  FROM report_presets
), d AS (
  SELECT *, MIN(preset_id) OVER (PARTITION BY analysis, start_date, end_date, scale, as_of) AS first_id FROM n
), p AS (
  SELECT *,
    CASE
      WHEN analysis IS NULL OR analysis NOT IN ('abc_xyz', 'rfm', 'cohort_activity', 'cohort_ltv') THEN 'unknown_analysis'
      WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_dates'
      WHEN end_date < start_date THEN 'reversed_period'
      WHEN analysis = 'abc_xyz' AND (scale IS NULL OR scale NOT IN ('day', 'week', 'month', 'quarter', 'year')) THEN 'unknown_scale'
      WHEN first_id < preset_id THEN 'duplicate'
    END AS problem
  FROM d
)
SELECT preset_id, analysis, scale, problem IS NULL AS valid, problem FROM p
