-- Each activity line once, all columns as stored.
SELECT DISTINCT line_id, event_id, start_date, action_type, total_yield, is_active, recorded_at, notes FROM event_lines
