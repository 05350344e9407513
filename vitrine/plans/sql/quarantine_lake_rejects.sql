SELECT lake, file_name, line_no, raw_line, reason FROM checked_records WHERE reason IS NOT NULL
