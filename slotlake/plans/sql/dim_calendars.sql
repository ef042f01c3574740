SELECT calendar_id, doctor_id, clinic_id, calendar_type, clinic_name, location_address, service_type, calendar_status, created_at, updated_at, coalesce(removed_at, TIMESTAMP '9999-12-31 00:00:00') AS removed_at FROM calendars
