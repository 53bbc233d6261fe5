SELECT patient_num, days_since_admission, calendar_date, severe, deceased FROM $clinical_course
