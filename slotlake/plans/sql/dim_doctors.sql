SELECT doctor_id, name, surname, email, phone_number, specialization, created_at, updated_at FROM doctors
