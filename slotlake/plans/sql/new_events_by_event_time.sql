SELECT * FROM patient_booking_events
WHERE created_at > coalesce((SELECT max(created_at) FROM patient_booking_events
                             WHERE ingested_at < TIMESTAMP '2025-07-01 00:00:00'),
                            TIMESTAMP '1900-01-01 00:00:00')
