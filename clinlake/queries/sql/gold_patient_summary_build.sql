SELECT * FROM patient_summary
