SELECT file_path, line_no, line, reason FROM register_records WHERE reason IS NOT NULL
