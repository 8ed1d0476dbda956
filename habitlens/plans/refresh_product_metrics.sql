WITH fresh(section) AS (VALUES ('kpis'), ('signups'), ('dau'), ('outcomes'), ('activationByType'), ('cohort'), ('retention'), ('geo'), ('streaks'), ('stickiness'), ('engagement'), ('generatedAt'))
SELECT section, TIMESTAMPTZ '2026-06-09 12:00:00+00' AS refreshed_at, false AS carried FROM fresh
UNION ALL
SELECT section, refreshed_at, true AS carried FROM snapshot_sections WHERE section NOT IN ('kpis', 'signups', 'dau', 'outcomes', 'activationByType', 'cohort', 'retention', 'geo', 'streaks', 'stickiness', 'engagement', 'generatedAt')
