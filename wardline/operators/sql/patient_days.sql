SELECT patient_num, days_since_admission, calendar_date FROM $clinical_course
