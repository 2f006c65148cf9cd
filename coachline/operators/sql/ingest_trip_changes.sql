-- One row per distinct change seq whose images fit its action.
SELECT DISTINCT seq, changed_at, action, user_id, before, after FROM trip_changes
WHERE seq IS NOT NULL AND (
  (action = 'INSERT' AND after IS NOT NULL AND before IS NULL)
  OR (action = 'DELETE' AND before IS NOT NULL AND after IS NULL)
  OR (action = 'UPDATE' AND before IS NOT NULL AND after IS NOT NULL))
