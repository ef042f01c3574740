SELECT clinic_id, clinic_name, clinic_address, is_independent FROM clinics
