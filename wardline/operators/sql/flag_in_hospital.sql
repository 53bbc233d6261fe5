SELECT patient_num, days_since_admission, calendar_date, in_hospital FROM $clinical_course
