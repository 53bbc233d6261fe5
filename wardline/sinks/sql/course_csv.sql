SELECT line_no, line FROM $plain_csv_lines WHERE file_name = 'course'
