SELECT fresh.*, (fresh.arrest_percentage, fresh.arrest_count)
                IS DISTINCT FROM (stale.arrest_percentage, stale.arrest_count) AS changed
FROM $yearly_summary($current_state($versions)) fresh
LEFT JOIN $yearly_summary(incidents) stale USING (year, primary_type)
